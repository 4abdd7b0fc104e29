-- Per device, the first non-missing value of each column in date order
-- (undated last, then id), each column on its own.
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
              ORDER BY inspection_date IS NULL, inspection_date, inspection_id) AS pos
    FROM inspections WHERE device_id IS NOT NULL
)
SELECT arg_min(inspection_id, pos) FILTER (WHERE inspection_id IS NOT NULL) AS inspection_id,
       device_id,
       arg_min(inspection_date, pos) FILTER (WHERE inspection_date IS NOT NULL) AS inspection_date,
       arg_min(inspection_type, pos) FILTER (WHERE inspection_type IS NOT NULL) AS inspection_type,
       arg_min(inspection_outcome, pos) FILTER (WHERE inspection_outcome IS NOT NULL) AS inspection_outcome
FROM o GROUP BY device_id
