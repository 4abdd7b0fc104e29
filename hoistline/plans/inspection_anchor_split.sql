-- Each device's latest inspection (undated last, then greatest id) is its
-- anchor, copies included; all other rows are history.
WITH anchors AS (
    SELECT device_id, inspection_id AS anchor_id FROM (
        SELECT device_id, inspection_id, row_number() OVER (PARTITION BY device_id
               ORDER BY inspection_date IS NULL, inspection_date DESC, inspection_id DESC) AS pos
        FROM inspections WHERE device_id IS NOT NULL) WHERE pos = 1
)
SELECT i.inspection_id, i.device_id, i.inspection_date,
       CASE WHEN i.inspection_id = a.anchor_id THEN 'anchor' ELSE 'history' END AS role
FROM inspections i JOIN anchors a USING (device_id)
