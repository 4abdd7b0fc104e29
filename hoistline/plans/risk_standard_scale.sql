-- Scores standardised with the population deviation (0 when constant).
WITH s AS (SELECT avg(risk_score) AS m, stddev_pop(risk_score) AS sd FROM compliance_orders)
SELECT order_id, risk_score, CASE WHEN sd = 0 THEN 0.0 ELSE (risk_score - m) / sd END AS scaled
FROM compliance_orders, s WHERE risk_score IS NOT NULL
