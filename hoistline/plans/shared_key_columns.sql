-- Normalised column names shared by all six device tables.
WITH names AS (
    SELECT table_name, upper(replace(column_name, ' ', '')) AS column_name
    FROM information_schema.columns
    WHERE table_name IN ('licences', 'installed_devices', 'inspections', 'compliance_orders',
                         'alterations', 'incidents')
)
SELECT column_name, CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS rank
FROM names GROUP BY column_name HAVING count(DISTINCT table_name) = 6
