WITH offered AS (
    SELECT admin_unit_code AS unit, habitat_source AS habitat, common_name AS species
    FROM observations
)
SELECT DISTINCT filter_name, option_value,
       dense_rank() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS place
FROM (UNPIVOT offered ON COLUMNS(*) INTO NAME filter_name VALUE option_value)
UNION
SELECT 'year', year(survey_date)::VARCHAR, dense_rank() OVER (ORDER BY year(survey_date))::INT
FROM observations
WHERE survey_date IS NOT NULL
