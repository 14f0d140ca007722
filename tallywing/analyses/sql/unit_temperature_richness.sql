SELECT admin_unit_code,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temp,
       count(DISTINCT scientific_name) AS unique_species,
       count(common_name) AS observations
FROM ({{analyses/default_selection}})
GROUP BY admin_unit_code
