-- Whether the device key of each device table is unique, a missing key
-- counting as one value.
WITH c AS (
SELECT 'licences' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM licences
UNION ALL
SELECT 'installed_devices' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM installed_devices
UNION ALL
SELECT 'inspections' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM inspections
UNION ALL
SELECT 'compliance_orders' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM compliance_orders
UNION ALL
SELECT 'alterations' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM alterations
UNION ALL
SELECT 'incidents' AS table_name, count(*) AS row_count, count(device_id) AS non_null,
       count(DISTINCT device_id) AS distinct_values, count(*) - count(device_id) AS null_rows
FROM incidents
)
SELECT table_name, row_count, non_null, distinct_values, null_rows,
       distinct_values + CASE WHEN null_rows > 0 THEN 1 ELSE 0 END = non_null AS "unique"
FROM c
