SELECT habitat_source,
       count(*) AS row_count,
       min(survey_date) AS first_date,
       max(survey_date) AS last_date,
       min(lower_fence) AS lower_fence,
       min(upper_fence) AS upper_fence,
       count(*) FILTER (capped) AS capped_rows,
       count(*) - count(readings.temperature) AS missing_temperature,
       count(*) - count(readings.humidity) AS missing_humidity,
       count(*) FILTER (imputed) AS imputed_humidity,
       string_agg(DISTINCT sex, '|' ORDER BY sex) AS sex_values
FROM ({{cleaning/readings}}) readings
JOIN ({{cleaning/parse_dates_times}}) USING (habitat_source, row_id)
JOIN ({{cleaning/normalize_fields}}) USING (habitat_source, row_id)
JOIN ({{cleaning/cap_temperature_outliers}}) USING (habitat_source, row_id)
JOIN ({{cleaning/impute_humidity}}) USING (habitat_source, row_id)
GROUP BY habitat_source
