-- Per licence status, non-missing values of every other column.
SELECT licence_status, count(device_id) AS device_id, count(location) AS location,
       count(licence_expiry) AS licence_expiry, count(holder_address) AS holder_address,
       count(billing_address) AS billing_address
FROM licences WHERE licence_status IS NOT NULL GROUP BY licence_status
