-- Each narrative as [CLS], the first 126 word ids ([UNK] for unknown
-- words), [SEP] and padding to 128, with the attention mask.
WITH words AS (
    SELECT incident_id,
           regexp_extract_all(lower(coalesce(narrative, '')), '[\p{L}\p{M}\p{Nd}\p{Pc}]+')[1:126] AS ws
    FROM incidents
),
ids AS (
    SELECT w.incident_id, list(coalesce(v.token_id, 1) ORDER BY u.pos) FILTER (WHERE u.pos IS NOT NULL) AS ids
    FROM words w
    LEFT JOIN (SELECT incident_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM words) u
      USING (incident_id)
    LEFT JOIN vocabulary v ON v.token = u.word
    GROUP BY w.incident_id
)
SELECT incident_id,
       list_concat([2::BIGINT], coalesce(ids, []::BIGINT[]), [3::BIGINT],
                   list_transform(range(126 - length(coalesce(ids, []::BIGINT[]))), lambda x: 0::BIGINT)) AS input_ids,
       list_concat(list_transform(range(length(coalesce(ids, []::BIGINT[])) + 2), lambda x: 1::INTEGER),
                   list_transform(range(126 - length(coalesce(ids, []::BIGINT[]))), lambda x: 0::INTEGER)) AS attention_mask
FROM ids
