-- Outcomes held by fewer rows than 1% of the table (NULL outcomes counted
-- in the total) replaced by 'Other'.
WITH n AS (SELECT inspection_outcome AS v, count(*) AS c FROM inspections GROUP BY 1),
total AS (SELECT count(*) AS t FROM inspections)
SELECT i.inspection_id, i.device_id, i.inspection_date, i.inspection_type,
       CASE WHEN i.inspection_outcome IS NULL THEN NULL
            WHEN n.c < 0.01 * total.t THEN 'Other' ELSE i.inspection_outcome END AS inspection_outcome
FROM inspections i LEFT JOIN n ON i.inspection_outcome = n.v CROSS JOIN total
