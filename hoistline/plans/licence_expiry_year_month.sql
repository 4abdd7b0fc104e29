-- Expiries per month of each year with more than five, active and all licences.
WITH p AS (
    SELECT licence_status, licence_expiry,
           regexp_extract(licence_expiry, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', ['d', 'm', 'y']) AS parts
    FROM licences
),
d AS (
    SELECT licence_status,
           CASE WHEN regexp_full_match(coalesce(licence_expiry, ''), '\d{1,2}-[A-Za-z]{3}-\d{2}')
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(parts.m)) IS NOT NULL
           THEN try_strptime(
                  CASE WHEN TRY_CAST(parts.y AS INTEGER) >= 69 THEN '19' ELSE '20' END || parts.y || '-' ||
                  CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(parts.m)) AS VARCHAR) || '-' || parts.d, '%Y-%m-%d')::DATE
           END AS e
    FROM p
),
scoped AS (
    SELECT 'all' AS scope, e FROM d
    UNION ALL SELECT 'active', e FROM d WHERE licence_status = 'ACTIVE'
)
SELECT scope, strftime(date_trunc('month', e), '%Y-%m') AS year_month,
       monthname(date_trunc('month', e)) || ' ' || CAST(year(e) AS VARCHAR) AS label,
       CAST(year(e) AS INTEGER) AS year, CAST(month(e) AS INTEGER) AS month,
       count(*) AS occurrences
FROM scoped WHERE e IS NOT NULL
GROUP BY scope, date_trunc('month', e), year(e), month(e)
HAVING count(*) > 5
