SELECT survey_year AS calendar_year, habitat_source,
       count(common_name) AS observations,
       count(DISTINCT scientific_name) AS unique_species
FROM ({{analyses/default_selection}})
GROUP BY ALL
