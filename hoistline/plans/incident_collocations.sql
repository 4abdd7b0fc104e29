-- Adjacent word pairs within a narrative, neither a stop word, scoring above
-- 30 on Dunning's log-likelihood ratio; word counts fold plurals.
WITH docs AS (
    SELECT incident_id,
           list_filter(list_transform(
               regexp_extract_all(replace(upper(coalesce(narrative, 'None')), 'ELEVATOR', ''),
                                  '[\p{L}\p{M}\p{Nd}\p{Pc}][\p{L}\p{M}\p{Nd}\p{Pc}'']*'),
               lambda t: regexp_replace(t, '''S$', '')),
               lambda t: NOT regexp_full_match(t, '\p{Nd}+')) AS toks
    FROM incidents
),
pairs AS (
    SELECT toks[i] AS first_word, toks[i + 1] AS second_word
    FROM docs, range(1, length(toks)) r(i)
),
pair_counts AS (
    SELECT first_word, second_word, count(*) AS c12 FROM pairs
    WHERE lower(first_word) NOT IN (SELECT word FROM stop_words)
      AND lower(second_word) NOT IN (SELECT word FROM stop_words)
    GROUP BY 1, 2
),
words AS (
    SELECT t AS term, count(*) AS n FROM (SELECT unnest(toks) AS t FROM docs)
    WHERE lower(t) NOT IN (SELECT word FROM stop_words) GROUP BY 1
),
total AS (SELECT sum(n) AS big_n FROM words),
plurals AS (
    SELECT c.term AS plural, s.term AS single, c.n FROM words c JOIN words s
      ON c.term LIKE '%S' AND c.term NOT LIKE '%SS' AND s.term = left(c.term, length(c.term) - 1)
),
merged AS (
    SELECT w.term, w.n + coalesce(p.n, 0) AS m FROM words w LEFT JOIN plurals p ON p.single = w.term
),
std AS (
    SELECT w.term, coalesce(p.single, w.term) AS standard FROM words w
    LEFT JOIN plurals p ON p.plural = w.term
),
wc AS (SELECT s.term, m.m FROM std s JOIN merged m ON m.term = s.standard),
scored AS (
    SELECT pc.first_word, pc.second_word, pc.c12, a.m::DOUBLE AS c1, b.m::DOUBLE AS c2,
           total.big_n::DOUBLE AS n
    FROM pair_counts pc JOIN wc a ON a.term = pc.first_word JOIN wc b ON b.term = pc.second_word, total
),
s2 AS (
    SELECT *, c2 / n AS p, c12 / c1 AS p1, (c2 - c12) / (n - c1) AS p2 FROM scored
),
s3 AS (
    SELECT first_word, second_word, c12,
           CASE WHEN n <= c1 OR n <= c2 THEN 0.0 ELSE 2 * (
             (c12 * ln(greatest(p1, 1e-10)) + (c1 - c12) * ln(greatest(1 - p1, 1e-10)))
           + ((c2 - c12) * ln(greatest(p2, 1e-10)) + (n - c1 - (c2 - c12)) * ln(greatest(1 - p2, 1e-10)))
           - (c12 * ln(greatest(p, 1e-10)) + (c1 - c12) * ln(greatest(1 - p, 1e-10)))
           - ((c2 - c12) * ln(greatest(p, 1e-10)) + (n - c1 - (c2 - c12)) * ln(greatest(1 - p, 1e-10))))
           END AS score
    FROM s2
)
SELECT first_word, second_word, c12 AS pair_count, score FROM s3 WHERE score > 30
