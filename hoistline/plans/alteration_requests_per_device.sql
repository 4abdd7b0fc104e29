-- Alteration requests of every registry device, in all and by status.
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
n AS (
    SELECT device_id, request_status AS k, count(*) AS v FROM alterations GROUP BY ALL
),
m AS (
    SELECT device_id, map_from_entries(list({'k': k, 'v': v} ORDER BY k)) AS counts
    FROM n WHERE k IS NOT NULL GROUP BY device_id
)
SELECT d.device_id,
       (SELECT count(*) FROM alterations a WHERE a.device_id = d.device_id) AS requests,
       coalesce(m.counts, MAP {}::MAP(VARCHAR, BIGINT)) AS status_counts
FROM (SELECT DISTINCT device_id FROM reg) d LEFT JOIN m USING (device_id)
