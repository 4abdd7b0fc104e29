-- Registry rows left-joined to inspections: rows, devices and averages.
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
),
reg AS (
    SELECT device_id FROM j WHERE device_id NOT IN (SELECT device_id FROM bad)
      AND device_status = 'Active'
      AND device_type IN ('Passenger Elevator', 'Freight Elevator', 'LULA Elevator')
),
joined AS (SELECT r.device_id, s.inspection_id FROM reg r LEFT JOIN inspections s USING (device_id))
SELECT count(*) AS joined_rows, count(DISTINCT device_id) AS devices,
       count(*) / count(DISTINCT device_id) AS avg_rows_per_device,
       count(inspection_id) / count(DISTINCT device_id) AS avg_inspections_per_device
FROM joined
