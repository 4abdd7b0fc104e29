-- Scores centred by the median and divided by the interquartile range
-- (interpolated quantiles; a zero range counts as 1).
WITH s AS (
    SELECT quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS q2,
           quantile_cont(risk_score, 0.75) AS q3 FROM compliance_orders
)
SELECT order_id, risk_score,
       (risk_score - q2) / CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS scaled
FROM compliance_orders, s WHERE risk_score IS NOT NULL
