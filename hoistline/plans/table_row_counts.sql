-- Row count of every table.
SELECT 'licences' AS table_name, count(*) AS row_count FROM licences
UNION ALL SELECT 'installed_devices', count(*) FROM installed_devices
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'compliance_orders', count(*) FROM compliance_orders
UNION ALL SELECT 'alterations', count(*) FROM alterations
UNION ALL SELECT 'incidents', count(*) FROM incidents
UNION ALL SELECT 'stop_words', count(*) FROM stop_words
UNION ALL SELECT 'word_forms', count(*) FROM word_forms
UNION ALL SELECT 'vocabulary', count(*) FROM vocabulary
