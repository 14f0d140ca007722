-- Every staged row with the fact's types, and whether it is admitted.
WITH typed AS (
    SELECT admin_unit_code, plot_name, observer AS observer_name, aou_code, habitat_source,
           interval_length, id_method, season, distance, sex, sky, sky_clean, wind, wind_category,
           disturbance, disturbance_level, source_sheet,
           strftime(coalesce(
               try_strptime(regexp_extract(survey_date[:10], '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'),
               try_strptime(regexp_extract(survey_date[:10], '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')
           ), '%Y%m%d')::INT AS date_key,
           TRY_CAST(regexp_extract(survey_year, '^([+-]?\d+)(\.0+)?$', 1) AS SMALLINT)::INT AS survey_year,
           TRY_CAST(regexp_extract(COLUMNS('^(visit|start_hour|distance_rank)$'),
                                   '^([+-]?\d+)(\.0+)?$', 1) AS UTINYINT)::INT AS "\1",
           strftime(try_strptime(regexp_extract(COLUMNS('^(start_time|end_time)$'),
                                                '^\d\d?:\d\d?:\d\d?$'), '%H:%M:%S'), '%H:%M:%S') AS "\1",
           TRY_CAST(regexp_extract(interval_mid_min,
                                   '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(5, 2)) AS interval_mid_min,
           TRY_CAST(regexp_extract(COLUMNS('^(temperature|humidity)$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(5, 1)) AS "\1",
           list_position(['True', 'False'],
                         COLUMNS('^(flyover_observed|previously_obs|initial_.*)$')) = 1 AS "\1",
           (at_risk = 'True') IS TRUE AS at_risk
    FROM ({{warehouse/trimmed_rows}})
)
SELECT *,
       CASE WHEN admin_unit_code IS NULL THEN 'no_unit'
            WHEN plot_name IS NULL THEN 'no_plot'
            WHEN aou_code IS NULL THEN 'no_species'
            WHEN observer_name IS NULL THEN 'no_observer'
            WHEN habitat_source IS NULL THEN 'no_habitat'
            WHEN survey_year IS NULL THEN 'bad_year'
            WHEN coalesce(date_key, 0) < 10000 THEN 'bad_date'
            ELSE 'admitted' END AS outcome
FROM typed
