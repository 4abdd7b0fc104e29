-- One record per device from all six device tables.
WITH d AS (
    SELECT device_id FROM licences UNION SELECT device_id FROM installed_devices
    UNION SELECT device_id FROM inspections UNION SELECT device_id FROM compliance_orders
    UNION SELECT device_id FROM alterations UNION SELECT device_id FROM incidents
),
l AS (SELECT device_id, max(licence_status) AS licence_status FROM licences GROUP BY 1),
i AS (SELECT device_id, count(DISTINCT inspection_id) AS n FROM inspections GROUP BY 1),
last AS (
    SELECT device_id, inspection_date, inspection_outcome FROM inspections
    QUALIFY row_number() OVER (PARTITION BY device_id
        ORDER BY inspection_date DESC NULLS LAST, inspection_id DESC NULLS LAST) = 1
),
o AS (SELECT device_id, count(DISTINCT order_id) AS n, max(risk_score) AS risk FROM compliance_orders GROUP BY 1),
a AS (SELECT device_id, count(DISTINCT request_id) AS n FROM alterations GROUP BY 1),
c AS (SELECT device_id, count(DISTINCT incident_id) AS n FROM incidents GROUP BY 1)
SELECT d.device_id, l.device_id IS NOT NULL AS licensed, l.licence_status,
       d.device_id IN (SELECT device_id FROM installed_devices WHERE device_id IS NOT NULL) AS installed,
       coalesce(i.n, 0) AS inspections, last.inspection_date AS last_inspection_date,
       last.inspection_outcome AS last_outcome, coalesce(o.n, 0) AS orders, o.risk AS highest_risk_score,
       coalesce(a.n, 0) AS alterations, coalesce(c.n, 0) AS incidents
FROM d LEFT JOIN l USING (device_id) LEFT JOIN i USING (device_id) LEFT JOIN last USING (device_id)
LEFT JOIN o USING (device_id) LEFT JOIN a USING (device_id) LEFT JOIN c USING (device_id)
WHERE d.device_id IS NOT NULL
