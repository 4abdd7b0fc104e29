-- Scores rescaled to [0, 1] (0 when constant).
WITH s AS (SELECT min(risk_score) AS lo, max(risk_score) AS hi FROM compliance_orders)
SELECT order_id, risk_score, CASE WHEN hi = lo THEN 0.0 ELSE (risk_score - lo) / (hi - lo) END AS scaled
FROM compliance_orders, s WHERE risk_score IS NOT NULL
