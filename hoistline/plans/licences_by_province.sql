-- Licences per province code cut from the location.
SELECT substr(location, greatest(length(location) - 4, 1),
              greatest(length(location) - 2 - greatest(length(location) - 4, 1), 0)) AS province,
       count(*) AS licences
FROM licences WHERE location IS NOT NULL GROUP BY 1
