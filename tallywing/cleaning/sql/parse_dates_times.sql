WITH parsed AS (
    SELECT habitat_source, row_id,
           coalesce(
               try_strptime(regexp_extract(bare_survey_date, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1), '%Y-%m-%d'),
               try_strptime(regexp_extract(bare_survey_date, '^(\d\d?/\d\d?/\d{4})([ T]|$)', 1), '%m/%d/%Y')
           )::DATE AS day,
           try_strptime(regexp_extract(bare_start_time, '^\d\d?:\d\d?:\d\d?$'), '%H:%M:%S') AS began,
           try_strptime(regexp_extract(bare_end_time, '^\d\d?:\d\d?:\d\d?$'), '%H:%M:%S') AS ended
    FROM ({{cleaning/stripped_rows}})
)
SELECT habitat_source, row_id,
       CASE WHEN year(day) > 0 THEN day END AS survey_date,
       month(survey_date)::INT AS survey_month,
       strftime(survey_date, '%b') AS month_name,
       ['Winter', 'Spring', 'Summer', 'Autumn'][survey_month % 12 // 3 + 1] AS season,
       strftime(began, '%H:%M:%S') AS start_time,
       strftime(ended, '%H:%M:%S') AS end_time,
       hour(began)::INT AS start_hour
FROM parsed
