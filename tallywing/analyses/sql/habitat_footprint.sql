SELECT admin_unit_code, habitat_source, park_name, lat, lon,
       count(common_name) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(*) FILTER (at_risk) AS at_risk_observations,
       unique_species / nullif(max(unique_species) OVER (), 0) AS richness_share
FROM ({{analyses/located_rows}})
GROUP BY admin_unit_code, habitat_source, park_name, lat, lon
