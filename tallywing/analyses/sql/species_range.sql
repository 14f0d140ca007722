WITH located AS ({{analyses/located_rows}}),
markers AS (
    SELECT admin_unit_code, park_name, lat, lon,
           unnest((SELECT list(DISTINCT common_name) FROM ({{analyses/default_selection}}))) AS common_name
    FROM (SELECT DISTINCT admin_unit_code, park_name, lat, lon FROM located)
)
SELECT common_name, admin_unit_code, markers.park_name, markers.lat, markers.lon,
       count(habitat_source) AS observations,
       string_agg(DISTINCT habitat_source, ' + ' ORDER BY habitat_source) AS habitats,
       count(habitat_source) / nullif(max(count(habitat_source)) OVER (PARTITION BY common_name), 0)
           AS share_of_max
FROM markers LEFT JOIN located USING (common_name, admin_unit_code)
WHERE common_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
