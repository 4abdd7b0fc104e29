-- Each order with its device's next inspection that found the orders cleared,
-- other than the one that issued it, and the days until then.
WITH issued AS (
    SELECT DISTINCT order_id, device_id, inspection_id,
           coalesce(try_strptime(date_of_issue, '%Y-%m-%d %H:%M:%S'),
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}-\d{2}-\d{2}')
                         THEN try_strptime(date_of_issue, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}/\d{2}/\d{2}')
                         THEN try_strptime(date_of_issue, '%Y/%m/%d') END) AS issued_at
    FROM compliance_orders
)
SELECT o.order_id, o.device_id, o.issued_at, v.inspection_id AS resolved_by, v.inspection_date AS resolved_at,
       date_diff('day', o.issued_at::DATE, v.inspection_date::DATE) AS days_open
FROM issued o LEFT JOIN (SELECT DISTINCT * FROM inspections WHERE inspection_outcome = 'Orders Cleared') v
  ON v.device_id = o.device_id AND v.inspection_date > o.issued_at
 AND v.inspection_id IS DISTINCT FROM o.inspection_id
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.inspection_date, v.inspection_id) = 1
