-- Inspections joined to licences and installed devices on the device key.
SELECT s.device_id, s.inspection_id, s.inspection_date, s.inspection_type, s.inspection_outcome,
       l.location, l.licence_status, l.licence_expiry, l.holder_address, l.billing_address,
       i.location_of_device, i.device_status, i.device_type, i.owner_address
FROM inspections s JOIN licences l ON s.device_id = l.device_id
JOIN installed_devices i ON s.device_id = i.device_id
