WITH located AS ({{analyses/located_rows}}),
markers AS (
    SELECT common_name, unnest(['Forest', 'Grassland']) AS habitat_source,
           admin_unit_code, park_name, lat, lon
    FROM ({{analyses/species_range}})
)
SELECT markers.*, count(survey_date) AS observations,
       count(survey_date) / nullif(
           max(count(survey_date)) OVER (PARTITION BY markers.common_name, markers.habitat_source), 0
       ) AS share_of_max
FROM markers LEFT JOIN located USING (common_name, habitat_source, admin_unit_code)
GROUP BY 1, 2, 3, 4, 5, 6
