SELECT admin_unit_code, habitat_source,
       count(common_name) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT common_name) FILTER (at_risk) AS at_risk_species,
       round_even(avg(round_even(temperature * 10, 0)) FILTER (isfinite(temperature)), 0) / 10 AS avg_temp,
       round_even(avg(round_even(humidity * 10, 0)) FILTER (isfinite(humidity)), 0) / 10 AS avg_humidity,
       row_number() OVER (ORDER BY unique_species DESC, admin_unit_code, habitat_source)::INT AS place
FROM ({{analyses/default_selection}})
GROUP BY admin_unit_code, habitat_source
