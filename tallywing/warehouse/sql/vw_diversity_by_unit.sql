SELECT admin_unit_code, habitat_source, survey_year,
       count(*) AS total_observations,
       count(DISTINCT aou_code) AS unique_species,
       count(*) FILTER (at_risk) AS at_risk_observations,
       count(DISTINCT aou_code) FILTER (at_risk) AS at_risk_species,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity
FROM ({{warehouse/fact_observations}})
GROUP BY ALL
