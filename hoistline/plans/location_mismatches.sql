-- Active-licence join rows whose two addresses differ (NULL counts as different).
SELECT l.device_id, l.location, i.location_of_device, i.owner_address, l.holder_address,
       l.billing_address
FROM licences l JOIN installed_devices i ON l.device_id = i.device_id
WHERE l.licence_status = 'ACTIVE' AND coalesce(l.location <> i.location_of_device, true)
