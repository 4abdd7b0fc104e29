-- Orders with parsed dates, filled text and scores, joined text, and their
-- position in date order (undated last, then order id).
WITH p AS (
    SELECT *, coalesce(try_strptime(date_of_issue, '%Y-%m-%d %H:%M:%S'),
                       CASE WHEN regexp_full_match(date_of_issue, '\d{4}-\d{2}-\d{2}')
                            THEN try_strptime(date_of_issue, '%Y-%m-%d') END,
                       CASE WHEN regexp_full_match(date_of_issue, '\d{4}/\d{2}/\d{2}')
                            THEN try_strptime(date_of_issue, '%Y/%m/%d') END) AS d
    FROM compliance_orders
)
SELECT order_id, inspection_id, device_id, d AS date_of_issue,
       coalesce(directive, ' ') AS directive, coalesce(additional_info, ' ') AS additional_info,
       coalesce(directive, ' ') || ' ' || coalesce(additional_info, ' ') AS directive_with_information,
       coalesce(risk_score, 0.0) AS risk_score,
       row_number() OVER (ORDER BY d IS NULL, d, order_id) AS issue_rank
FROM p
