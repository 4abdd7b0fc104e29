-- The first five inspections by date (undated last), then id.
SELECT CAST(row_number() OVER (ORDER BY inspection_date IS NULL, inspection_date, inspection_id) AS INTEGER)
       AS position, *
FROM inspections
ORDER BY inspection_date IS NULL, inspection_date, inspection_id LIMIT 5
