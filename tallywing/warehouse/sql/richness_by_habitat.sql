WITH named AS (
    SELECT plot_name, habitat_source, scientific_name
    FROM ({{warehouse/fact_observations}})
    JOIN ({{warehouse/dim_species}}) USING (aou_code)
)
SELECT 'location_type' AS basis, location_type AS habitat, count(DISTINCT scientific_name) AS species_count
FROM named JOIN ({{warehouse/dim_plot}}) USING (plot_name)
GROUP BY location_type
UNION ALL
SELECT 'habitat_source', habitat_source, count(DISTINCT scientific_name)
FROM named
GROUP BY habitat_source
