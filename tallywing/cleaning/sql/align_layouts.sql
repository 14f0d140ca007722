SELECT * EXCLUDE (nps_taxon_code), nps_taxon_code AS taxon_code, 'Forest' AS habitat_source
FROM forest_sheets
UNION ALL BY NAME
SELECT *, 'Grassland' AS habitat_source
FROM grassland_sheets
