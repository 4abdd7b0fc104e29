-- Distinct devices of each installed type by licence.
SELECT i.device_type,
       count(DISTINCT i.device_id) FILTER (l.device_id IS NOT NULL AND l.licence_status IS NOT DISTINCT FROM 'ACTIVE')
           AS active_devices,
       count(DISTINCT i.device_id) FILTER (l.device_id IS NOT NULL AND l.licence_status IS DISTINCT FROM 'ACTIVE')
           AS other_devices,
       count(DISTINCT i.device_id) FILTER (l.device_id IS NULL) AS unlicensed_devices
FROM installed_devices i LEFT JOIN licences l ON i.device_id = l.device_id
WHERE i.device_type IS NOT NULL
GROUP BY i.device_type
