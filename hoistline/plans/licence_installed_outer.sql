-- Licences and installed devices, full outer join on the device key.
SELECT coalesce(l.device_id, i.device_id) AS device_id, l.location, l.licence_status,
       l.licence_expiry, l.holder_address, l.billing_address, i.location_of_device,
       i.device_status, i.device_type, i.owner_address
FROM licences l FULL OUTER JOIN installed_devices i ON l.device_id = i.device_id
