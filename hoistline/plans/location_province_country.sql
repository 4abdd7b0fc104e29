-- Province (fifth- to third-last character) and country (last two) of each location.
SELECT device_id,
       CASE WHEN location IS NULL THEN NULL
            ELSE substr(location, greatest(length(location) - 4, 1),
                        greatest(length(location) - 2 - greatest(length(location) - 4, 1), 0)) END AS province,
       CASE WHEN location IS NULL THEN NULL
            ELSE substr(location, greatest(length(location) - 1, 1)) END AS country
FROM licences
