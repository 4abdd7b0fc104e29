-- Share of orders without a score, as given and after imputation.
WITH f AS (
    SELECT o.risk_score, coalesce(o.risk_score, m.best) AS imputed
    FROM compliance_orders o LEFT JOIN (
        SELECT device_id, max(risk_score) AS best FROM compliance_orders
        WHERE device_id IS NOT NULL GROUP BY 1) m ON o.device_id = m.device_id
)
SELECT 'raw' AS stage, count(*) AS row_count, CAST(count(*) FILTER (WHERE risk_score IS NULL) AS BIGINT) AS missing_rows,
       100.0 * count(*) FILTER (WHERE risk_score IS NULL) / count(*) AS missing_percent FROM f
UNION ALL
SELECT 'imputed', count(*), CAST(count(*) FILTER (WHERE imputed IS NULL) AS BIGINT),
       100.0 * count(*) FILTER (WHERE imputed IS NULL) / count(*) FROM f
