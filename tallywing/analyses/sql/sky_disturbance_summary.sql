WITH selected AS ({{analyses/default_selection}})
SELECT 'sky' AS factor, sky_clean AS category,
       count(common_name) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       row_number() OVER (ORDER BY count(common_name) DESC, sky_clean)::INT AS place
FROM selected
GROUP BY sky_clean
UNION ALL
SELECT 'disturbance', disturbance_level,
       count(common_name),
       count(DISTINCT scientific_name),
       row_number() OVER (ORDER BY count(DISTINCT scientific_name) DESC, disturbance_level)::INT
FROM selected
GROUP BY disturbance_level
