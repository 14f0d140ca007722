SELECT survey_date, admin_unit_code, habitat_source,
       count(*) AS observations,
       count(*) FILTER (at_risk) AS at_risk_observations,
       count(DISTINCT scientific_name) AS unique_species
FROM observations
WHERE survey_date IS NOT NULL AND admin_unit_code IS NOT NULL
GROUP BY ALL
