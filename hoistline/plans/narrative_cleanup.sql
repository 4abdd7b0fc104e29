-- Narratives upper-cased ('None' for NULL) with every 'ELEVATOR' deleted.
SELECT incident_id, replace(upper(coalesce(narrative, 'None')), 'ELEVATOR', '') AS cleaned
FROM incidents
