-- The orders as written and read back: unchanged, empty text as NULL.
SELECT order_id, inspection_id, device_id, nullif(date_of_issue, '') AS date_of_issue,
       nullif(directive, '') AS directive, nullif(additional_info, '') AS additional_info, risk_score
FROM compliance_orders
