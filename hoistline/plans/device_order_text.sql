-- Per device, its order texts joined in issue-date order (undated last, then id).
WITH p AS (
    SELECT device_id, order_id,
           coalesce(directive, ' ') || ' ' || coalesce(additional_info, ' ') AS t,
           coalesce(try_strptime(date_of_issue, '%Y-%m-%d %H:%M:%S'),
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}-\d{2}-\d{2}')
                         THEN try_strptime(date_of_issue, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}/\d{2}/\d{2}')
                         THEN try_strptime(date_of_issue, '%Y/%m/%d') END) AS d
    FROM compliance_orders WHERE device_id IS NOT NULL
)
SELECT device_id, count(*) AS orders, string_agg(t, ' ' ORDER BY d IS NULL, d, order_id) AS order_text
FROM p GROUP BY device_id
