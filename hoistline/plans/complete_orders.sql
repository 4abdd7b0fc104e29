-- Orders with no NULL in any column.
SELECT * FROM compliance_orders
WHERE order_id IS NOT NULL AND inspection_id IS NOT NULL AND device_id IS NOT NULL
  AND date_of_issue IS NOT NULL AND directive IS NOT NULL AND additional_info IS NOT NULL
  AND risk_score IS NOT NULL
