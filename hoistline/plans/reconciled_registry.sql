-- Active licences joined to installed devices, devices with a conflicting
-- address row removed, then active devices of three elevator types.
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
)
SELECT * FROM j
WHERE device_id NOT IN (SELECT device_id FROM bad)
  AND device_status = 'Active'
  AND device_type IN ('Passenger Elevator', 'Freight Elevator', 'LULA Elevator')
