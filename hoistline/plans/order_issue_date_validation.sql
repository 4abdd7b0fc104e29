-- Orders whose issue date does not parse, with the reason.
WITH p AS (
    SELECT order_id, date_of_issue,
           coalesce(try_strptime(date_of_issue, '%Y-%m-%d %H:%M:%S'),
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}-\d{2}-\d{2}')
                         THEN try_strptime(date_of_issue, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(date_of_issue, '\d{4}/\d{2}/\d{2}')
                         THEN try_strptime(date_of_issue, '%Y/%m/%d') END) AS d
    FROM compliance_orders
)
SELECT order_id, date_of_issue,
       CASE WHEN date_of_issue IS NULL THEN 'missing'
            WHEN regexp_full_match(date_of_issue, '\s*') THEN 'empty'
            ELSE 'unparseable' END AS reason
FROM p WHERE d IS NULL
