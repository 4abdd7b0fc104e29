-- Each incident with its device's last inspection before it; of inspections
-- at the same time, the one with the greatest number.
SELECT i.incident_id, i.device_id, i.occurred_at, v.inspection_id, v.inspection_date, v.inspection_type,
       v.inspection_outcome
FROM incidents i LEFT JOIN (SELECT DISTINCT * FROM inspections) v
  ON v.device_id = i.device_id AND v.inspection_date < i.occurred_at
QUALIFY row_number() OVER (PARTITION BY i.incident_id
                           ORDER BY v.inspection_date DESC NULLS LAST, v.inspection_id DESC NULLS LAST) = 1
