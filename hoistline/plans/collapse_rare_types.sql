-- Inspections with types held by fewer than 250 rows replaced by 'Other'.
WITH n AS (SELECT inspection_type AS v, count(*) AS c FROM inspections GROUP BY 1)
SELECT i.inspection_id, i.device_id, i.inspection_date,
       CASE WHEN i.inspection_type IS NULL THEN NULL
            WHEN n.c < 250 THEN 'Other' ELSE i.inspection_type END AS inspection_type,
       i.inspection_outcome
FROM inspections i LEFT JOIN n ON i.inspection_type = n.v
