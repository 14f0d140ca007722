-- The detections that belong to a survey, with its key as one value.
SELECT *, (plot_name, survey_date, start_time, observer) AS survey
FROM observations
WHERE COLUMNS('^(plot_name|survey_date|start_time|observer)$') IS NOT NULL
