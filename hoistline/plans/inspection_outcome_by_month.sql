-- Inspections per calendar month and outcome.
SELECT strftime(inspection_date, '%Y-%m') AS year_month, inspection_outcome, count(*) AS row_count
FROM inspections
WHERE inspection_date IS NOT NULL AND inspection_outcome IS NOT NULL
GROUP BY ALL
