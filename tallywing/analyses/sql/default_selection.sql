-- The detections that the dashboard shows before any filter is narrowed.
SELECT * REPLACE (year(survey_date)::INT AS survey_year,
                  month(survey_date)::INT AS survey_month,
                  strftime(survey_date, '%b') AS month_name,
                  (pif_watchlist_status OR regional_stewardship_status) IS TRUE AS at_risk)
FROM observations
WHERE admin_unit_code IS NOT NULL AND habitat_source IS NOT NULL AND survey_date IS NOT NULL
