-- Distinct outcomes numbered by first appearance (date, undated last, then id).
WITH firsts AS (
    SELECT inspection_outcome,
           min(struct_pack(u := inspection_date IS NULL, d := inspection_date, i := inspection_id)) AS f
    FROM inspections WHERE inspection_outcome IS NOT NULL GROUP BY 1
)
SELECT inspection_outcome, CAST(row_number() OVER (ORDER BY f) - 1 AS BIGINT) AS code FROM firsts
