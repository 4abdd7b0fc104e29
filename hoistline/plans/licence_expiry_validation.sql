-- Licence expiry parsed as 'd-MMM-yy' (any-case month, 69-99 as 19xx),
-- with a status for placeholders, blanks and invalid text.
WITH p AS (
    SELECT device_id, licence_expiry,
           regexp_extract(licence_expiry, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', ['d', 'm', 'y']) AS parts
    FROM licences
),
d AS (
    SELECT device_id, licence_expiry,
           CASE WHEN regexp_full_match(coalesce(licence_expiry, ''), '\d{1,2}-[A-Za-z]{3}-\d{2}')
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(parts.m)) IS NOT NULL
           THEN try_strptime(
                  CASE WHEN TRY_CAST(parts.y AS INTEGER) >= 69 THEN '19' ELSE '20' END || parts.y || '-' ||
                  CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(parts.m)) AS VARCHAR) || '-' || parts.d, '%Y-%m-%d')::DATE
           END AS expiry_date
    FROM p
)
SELECT device_id, licence_expiry, expiry_date,
       CASE WHEN expiry_date IS NOT NULL THEN 'valid'
            WHEN licence_expiry = '0' THEN 'placeholder'
            WHEN licence_expiry IS NULL OR regexp_full_match(licence_expiry, '\s*') THEN 'missing'
            ELSE 'invalid' END AS status
FROM d
