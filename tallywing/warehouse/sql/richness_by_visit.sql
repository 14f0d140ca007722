SELECT visit,
       count(DISTINCT scientific_name) AS species_count,
       lag(species_count) OVER (ORDER BY visit NULLS FIRST) AS prev_visit
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_species}}) USING (aou_code)
GROUP BY visit
