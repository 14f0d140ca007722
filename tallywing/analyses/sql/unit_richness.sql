SELECT admin_unit_code, habitat_source,
       count(DISTINCT scientific_name) AS unique_species,
       row_number() OVER (ORDER BY unique_species DESC, admin_unit_code, habitat_source)::INT AS place
FROM observations
WHERE admin_unit_code IS NOT NULL
GROUP BY admin_unit_code, habitat_source
