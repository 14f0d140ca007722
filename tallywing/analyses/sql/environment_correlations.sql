WITH surveys AS (
    SELECT survey,
           count(*)::DOUBLE AS detections,
           count(DISTINCT scientific_name)::DOUBLE AS richness,
           avg(temperature) FILTER (isfinite(temperature)) AS temperature,
           avg(humidity) FILTER (isfinite(humidity)) AS humidity,
           avg(list_position(['Calm', 'Light Air', 'Light Breeze', 'Gentle Breeze', 'Strong'],
                             wind_category) - 1) AS wind,
           avg(list_position(['None', 'Slight', 'Moderate', 'High'], disturbance_level) - 1) AS disturbance
    FROM ({{analyses/survey_rows}})
    GROUP BY survey
),
variables AS (UNPIVOT surveys ON COLUMNS(* EXCLUDE survey) INTO NAME name VALUE value)
SELECT first.name AS variable_a, second.name AS variable_b,
       regr_count(a.value, b.value)::BIGINT AS surveys,
       CASE WHEN least(regr_sxx(a.value, b.value), regr_syy(a.value, b.value)) > 1e-20
            THEN corr(a.value, b.value) END AS pearson_r
FROM unnest(['detections', 'disturbance', 'humidity', 'richness', 'temperature']) first(name)
JOIN unnest(['disturbance', 'humidity', 'richness', 'temperature', 'wind']) second(name)
    ON first.name < second.name
LEFT JOIN variables a ON a.name = first.name
LEFT JOIN variables b ON b.name = second.name AND b.survey = a.survey
GROUP BY ALL
