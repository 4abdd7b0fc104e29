-- A risk score of 0 becomes NULL.
SELECT order_id, device_id, CASE WHEN risk_score = 0 THEN NULL ELSE risk_score END AS risk_score
FROM compliance_orders
