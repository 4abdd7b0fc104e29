-- Distinct (device, risk score) pairs with both present.
SELECT DISTINCT device_id, risk_score FROM compliance_orders
WHERE device_id IS NOT NULL AND risk_score IS NOT NULL
