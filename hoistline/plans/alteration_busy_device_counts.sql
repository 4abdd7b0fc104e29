-- Filled values per column of the merged alteration rows of busy devices.
WITH j AS (
    SELECT l.device_id, l.location, l.licence_status, l.licence_expiry, l.holder_address,
           l.billing_address, i.location_of_device, i.device_status, i.device_type, i.owner_address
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
    SELECT * FROM j WHERE device_id NOT IN (SELECT device_id FROM bad)
      AND device_status = 'Active'
      AND device_type IN ('Passenger Elevator', 'Freight Elevator', 'LULA Elevator')
),
merged AS (
    SELECT coalesce(r.device_id, a.device_id) AS device_id, r.location, r.licence_status,
           r.licence_expiry, r.holder_address, r.billing_address, r.location_of_device,
           r.device_status, r.device_type, r.owner_address, a.request_id, a.alteration_type,
           a.request_status, a.submitted_on
    FROM reg r FULL OUTER JOIN alterations a ON r.device_id = a.device_id
)
SELECT device_id, location_of_device,
       count(location) AS location,
       count(licence_status) AS licence_status,
       count(licence_expiry) AS licence_expiry,
       count(holder_address) AS holder_address,
       count(billing_address) AS billing_address,
       count(device_status) AS device_status,
       count(device_type) AS device_type,
       count(owner_address) AS owner_address,
       count(request_id) AS request_id,
       count(alteration_type) AS alteration_type,
       count(request_status) AS request_status,
       count(submitted_on) AS submitted_on
FROM merged
WHERE device_id IS NOT NULL AND location_of_device IS NOT NULL
GROUP BY device_id, location_of_device HAVING count(*) > 5
