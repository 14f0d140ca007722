WITH units AS (
    SELECT 'unit' AS node_kind, habitat_source, admin_unit_code, count(DISTINCT scientific_name) AS richness
    FROM ({{analyses/default_selection}})
    GROUP BY habitat_source, admin_unit_code
)
SELECT * FROM units
UNION ALL
SELECT 'habitat', habitat_source, NULL, sum(richness)::BIGINT FROM units GROUP BY habitat_source
