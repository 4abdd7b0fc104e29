-- Reconciled registry rows and inspections, full outer join on the device key.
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
    SELECT * FROM j
    WHERE device_id NOT IN (SELECT device_id FROM bad)
      AND device_status = 'Active'
      AND device_type IN ('Passenger Elevator', 'Freight Elevator', 'LULA Elevator')
)
SELECT coalesce(r.device_id, s.device_id) AS device_id, r.location, r.licence_status,
       r.licence_expiry, r.holder_address, r.billing_address, r.location_of_device,
       r.device_status, r.device_type, r.owner_address, s.inspection_id, s.inspection_date,
       s.inspection_type, s.inspection_outcome
FROM reg r FULL OUTER JOIN inspections s ON r.device_id = s.device_id
