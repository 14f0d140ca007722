SELECT DISTINCT ON (admin_unit_code, plot_name, survey_date, start_time, observer, common_name, distance, sex)
       *
FROM ({{cleaning/clean_rows}})
ORDER BY habitat_source, row_id
