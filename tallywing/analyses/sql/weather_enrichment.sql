SELECT DISTINCT ON (s.plot_name, survey_date, start_time, observer)
       s.*, read_at, air_temperature, relative_humidity, wind_mph, rain_mm
FROM (
    SELECT plot_name, survey_date, start_time, observer, count(*) AS detections
    FROM ({{analyses/survey_rows}})
    GROUP BY ALL
) s
LEFT JOIN weather_readings w
    ON w.plot_name = s.plot_name
    AND read_at::DATE = survey_date
    AND regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND read_at::TIME <= TRY_CAST(start_time AS TIME)
ORDER BY read_at DESC, fetched_at DESC, reading_id DESC
