-- Share of active-licence join rows whose addresses differ.
SELECT count(*) AS joined_rows,
       CAST(count(*) FILTER (WHERE coalesce(l.location <> i.location_of_device, true)) AS BIGINT) AS mismatched_rows,
       100.0 * count(*) FILTER (WHERE coalesce(l.location <> i.location_of_device, true)) / count(*) AS mismatch_percent
FROM licences l JOIN installed_devices i ON l.device_id = i.device_id
WHERE l.licence_status = 'ACTIVE'
