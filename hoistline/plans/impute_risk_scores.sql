-- Missing scores filled with the device's highest known score.
SELECT o.order_id, o.device_id, o.risk_score, coalesce(o.risk_score, m.best) AS imputed_risk_score
FROM compliance_orders o LEFT JOIN (
    SELECT device_id, max(risk_score) AS best FROM compliance_orders
    WHERE device_id IS NOT NULL GROUP BY 1) m ON o.device_id = m.device_id
