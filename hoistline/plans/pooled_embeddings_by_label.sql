-- Element-wise mean of each label's embedding vectors (mask 1); NULL when
-- the label's vectors differ in length or hold a NULL element.
WITH e AS (SELECT label, embedding FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL),
x AS (SELECT label, unnest(embedding) AS v, generate_subscripts(embedding, 1) AS pos FROM e),
sums AS (SELECT label, pos, sum(v::DOUBLE) AS s, count(*) - count(v) AS nulls FROM x GROUP BY 1, 2),
per AS (SELECT label, count(*) AS n, min(length(embedding)) AS lo, max(length(embedding)) AS hi FROM e GROUP BY 1)
SELECT p.label,
       CASE WHEN p.lo = p.hi AND sum(s.nulls) = 0
            THEN list(s.s / greatest(p.n, 1e-9) ORDER BY s.pos) END AS pooled
FROM per p JOIN sums s USING (label)
GROUP BY p.label, p.n, p.lo, p.hi
