-- Rows per device type of the reconciled registry before the type filter.
WITH j AS (
    SELECT l.device_id, l.location, i.location_of_device, i.device_status, i.device_type
    FROM licences l JOIN installed_devices i ON l.device_id = i.device_id
    WHERE l.licence_status = 'ACTIVE'
),
bad AS (
    SELECT DISTINCT device_id FROM j
    WHERE coalesce(location <> location_of_device, true)
      AND coalesce(nullif(regexp_extract(location, '\S+'), '') <>
                   nullif(regexp_extract(location_of_device, '\S+'), ''), true)
)
SELECT device_type, count(*) AS row_count FROM j
WHERE device_id NOT IN (SELECT device_id FROM bad) AND device_status = 'Active'
  AND device_type IS NOT NULL
GROUP BY device_type
