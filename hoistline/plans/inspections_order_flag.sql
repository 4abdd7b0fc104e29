-- Each inspection row flagged by whether an order refers to it.
SELECT i.inspection_id, i.device_id,
       EXISTS (SELECT 1 FROM compliance_orders o WHERE o.inspection_id = i.inspection_id) AS has_order
FROM inspections i
