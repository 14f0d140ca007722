SELECT habitat_source, row_id, admin_unit_code, plot_name, survey_date, start_time, observer,
       common_name, distance, sex, count(*) OVER sighting AS copies
FROM ({{cleaning/clean_rows}})
WINDOW sighting AS (
    PARTITION BY admin_unit_code, plot_name, survey_date, start_time, observer, common_name, distance, sex
)
QUALIFY row_number() OVER (sighting ORDER BY habitat_source, row_id) = 1
