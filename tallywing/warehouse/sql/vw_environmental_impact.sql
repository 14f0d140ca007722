SELECT admin_unit_code, habitat_source, sky_clean, wind_category, disturbance_level,
       round(temperature)::INT AS temp_rounded,
       count(*) AS observations,
       count(DISTINCT aou_code) AS unique_species
FROM ({{warehouse/fact_observations}})
GROUP BY ALL
