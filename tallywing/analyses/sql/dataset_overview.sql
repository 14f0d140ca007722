SELECT * EXCLUDE (top_species, common_wind)
FROM (
    SELECT (SELECT count(*) FROM (DESCRIBE observations))::INT AS column_count,
           min(survey_date) AS first_date,
           max(survey_date) AS last_date,
           coalesce(string_agg(DISTINCT admin_unit_code, '|' ORDER BY admin_unit_code), '') AS units,
           coalesce(string_agg(DISTINCT habitat_source, '|' ORDER BY habitat_source), '') AS habitats,
           coalesce(array_to_string(list_sort(list(DISTINCT survey_year)), '|'), '') AS survey_years
    FROM observations
)
POSITIONAL JOIN ({{analyses/key_metrics}})
POSITIONAL JOIN ({{analyses/peak_values}})
