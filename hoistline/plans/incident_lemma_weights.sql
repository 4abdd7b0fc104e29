-- Top 200 dictionary forms of narrative words: lower-cased tokens mapped
-- through the word forms, stop words dropped, plurals folded.
WITH toks AS (
    SELECT unnest(regexp_extract_all(replace(upper(coalesce(narrative, 'None')), 'ELEVATOR', ''),
                                     '[\p{L}\p{M}\p{Nd}\p{Pc}][\p{L}\p{M}\p{Nd}\p{Pc}'']*')) AS t
    FROM incidents
),
clean AS (
    SELECT lower(regexp_replace(t, '''S$', '')) AS w FROM toks
    WHERE NOT regexp_full_match(regexp_replace(t, '''S$', ''), '\p{Nd}+')
),
lemmas AS (
    SELECT coalesce(f.lemma, c.w) AS term FROM clean c LEFT JOIN word_forms f ON f.form = c.w
),
counts AS (
    SELECT term, count(*) AS n FROM lemmas WHERE lower(term) NOT IN (SELECT word FROM stop_words)
    GROUP BY term
),
plurals AS (
    SELECT c.term AS plural, s.term AS single, c.n FROM counts c JOIN counts s
      ON c.term LIKE '%s' AND c.term NOT LIKE '%ss' AND s.term = left(c.term, length(c.term) - 1)
),
merged AS (
    SELECT c.term, c.n + coalesce(p.n, 0) AS occurrences FROM counts c
    LEFT JOIN plurals p ON p.single = c.term
    WHERE c.term NOT IN (SELECT plural FROM plurals)
),
ranked AS (
    SELECT term, occurrences, row_number() OVER (ORDER BY occurrences DESC, term) AS rank FROM merged
)
SELECT term, occurrences, occurrences / max(occurrences) OVER () AS weight, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 200
