SELECT survey_month, month_name, count(*) AS observations
FROM observations
WHERE survey_month IS NOT NULL AND month_name IS NOT NULL
GROUP BY ALL
