-- Outcome frequencies, most frequent first, ties by value.
SELECT inspection_outcome, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, inspection_outcome) AS INTEGER) AS rank
FROM inspections WHERE inspection_outcome IS NOT NULL GROUP BY 1
