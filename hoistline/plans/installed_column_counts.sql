-- Per device type, non-missing values of every other installed column.
SELECT device_type, count(device_id) AS device_id, count(location_of_device) AS location_of_device,
       count(device_status) AS device_status, count(owner_address) AS owner_address
FROM installed_devices WHERE device_type IS NOT NULL GROUP BY device_type
