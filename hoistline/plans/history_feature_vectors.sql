-- Feature vectors of the per-device history counts: every type, then every
-- outcome occurring in any history, each in code-point order; label as double.
WITH outcome_rows AS (
    SELECT inspection_outcome AS v, count(*) AS n FROM inspections GROUP BY 1
),
collapsed AS (
    SELECT i.inspection_id, i.device_id, i.inspection_date, i.inspection_type,
           CASE WHEN i.inspection_outcome IS NULL THEN NULL
                WHEN o.n < 500 THEN 'Other' ELSE i.inspection_outcome END AS outcome
    FROM inspections i LEFT JOIN outcome_rows o ON i.inspection_outcome = o.v
    WHERE i.device_id IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
              ORDER BY inspection_date IS NULL, inspection_date DESC, inspection_id DESC) AS pos
    FROM collapsed
),
anchors AS (
    SELECT device_id, inspection_id AS anchor_id, outcome AS label_outcome
    FROM ordered WHERE pos = 1
),
history AS (
    SELECT c.* FROM collapsed c JOIN anchors a USING (device_id)
    WHERE c.inspection_id <> a.anchor_id
),
sizes AS (SELECT device_id, count(*) AS history_size FROM history GROUP BY 1),
type_n AS (
    SELECT device_id, inspection_type AS k, count(*) AS n FROM history
    WHERE inspection_type IS NOT NULL GROUP BY 1, 2
),
outcome_n AS (
    SELECT device_id, outcome AS k, count(*) AS n FROM history
    WHERE outcome IS NOT NULL GROUP BY 1, 2
),
type_maps AS (
    SELECT device_id, map_from_entries(list({'k': k, 'v': n} ORDER BY k)) AS type_counts
    FROM type_n GROUP BY 1
),
outcome_maps AS (
    SELECT device_id, map_from_entries(list({'k': k, 'v': n} ORDER BY k)) AS outcome_counts
    FROM outcome_n GROUP BY 1
),
feats AS (
    SELECT a.device_id, s.history_size,
           coalesce(t.type_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS type_counts,
           coalesce(o.outcome_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS outcome_counts,
           a.label_outcome
    FROM anchors a JOIN sizes s USING (device_id)
    LEFT JOIN type_maps t USING (device_id)
    LEFT JOIN outcome_maps o USING (device_id)
    WHERE a.label_outcome IS NOT NULL
),
codes AS (
    SELECT label_outcome, row_number() OVER (ORDER BY min(device_id)) - 1 AS label
    FROM feats GROUP BY 1
),
features AS (
SELECT f.device_id, f.history_size, f.type_counts, f.outcome_counts, f.label_outcome,
       CAST(c.label AS BIGINT) AS label
FROM feats f JOIN codes c USING (label_outcome)
),
type_keys AS (SELECT list(k ORDER BY k) AS ks FROM (SELECT DISTINCT unnest(map_keys(type_counts)) AS k FROM features)),
outcome_keys AS (SELECT list(k ORDER BY k) AS ks FROM (SELECT DISTINCT unnest(map_keys(outcome_counts)) AS k FROM features))
SELECT f.device_id,
       list_concat(list_transform(t.ks, lambda k: coalesce(f.type_counts[k], 0)::DOUBLE),
                   list_transform(o.ks, lambda k: coalesce(f.outcome_counts[k], 0)::DOUBLE)) AS features,
       f.label::DOUBLE AS label
FROM features f, type_keys t, outcome_keys o
