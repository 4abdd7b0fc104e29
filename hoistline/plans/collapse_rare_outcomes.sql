-- Inspections with outcomes held by fewer than 500 rows replaced by 'Other'.
WITH n AS (SELECT inspection_outcome AS v, count(*) AS c FROM inspections GROUP BY 1)
SELECT i.inspection_id, i.device_id, i.inspection_date, i.inspection_type,
       CASE WHEN i.inspection_outcome IS NULL THEN NULL
            WHEN n.c < 500 THEN 'Other' ELSE i.inspection_outcome END AS inspection_outcome
FROM inspections i LEFT JOIN n ON i.inspection_outcome = n.v
