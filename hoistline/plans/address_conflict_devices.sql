-- Devices with joined rows whose addresses differ and whose street-number
-- tokens differ or are missing.
WITH j AS (
    SELECT l.device_id, l.location AS a, i.location_of_device AS b,
           nullif(regexp_extract(l.location, '\S+'), '') AS ta,
           nullif(regexp_extract(i.location_of_device, '\S+'), '') AS tb
    FROM licences l JOIN installed_devices i ON l.device_id = i.device_id
    WHERE l.licence_status = 'ACTIVE'
)
SELECT device_id, count(*) AS conflicting_rows FROM j
WHERE coalesce(a <> b, true) AND coalesce(ta <> tb, true)
GROUP BY device_id
