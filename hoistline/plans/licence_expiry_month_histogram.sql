-- Active licences expiring in each calendar month, all years together.
WITH p AS (
    SELECT regexp_extract(licence_expiry, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', ['d', 'm', 'y']) AS parts,
           licence_expiry
    FROM licences WHERE licence_status = 'ACTIVE'
),
d AS (
    SELECT CASE WHEN regexp_full_match(coalesce(licence_expiry, ''), '\d{1,2}-[A-Za-z]{3}-\d{2}')
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(parts.m)) IS NOT NULL
           THEN try_strptime(
                  CASE WHEN TRY_CAST(parts.y AS INTEGER) >= 69 THEN '19' ELSE '20' END || parts.y || '-' ||
                  CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(parts.m)) AS VARCHAR) || '-' || parts.d, '%Y-%m-%d')::DATE
           END AS e
    FROM p
),
months AS (SELECT CAST(range AS INTEGER) AS month_number FROM range(1, 13))
SELECT m.month_number, monthname(make_date(2000, m.month_number, 1)) AS month_name,
       CAST(count(d.e) AS BIGINT) AS expiries
FROM months m LEFT JOIN d ON month(d.e) = m.month_number
GROUP BY m.month_number
