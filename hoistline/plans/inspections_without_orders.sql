-- Inspection rows no order refers to.
SELECT i.* FROM inspections i
WHERE NOT EXISTS (SELECT 1 FROM compliance_orders o WHERE o.inspection_id = i.inspection_id)
