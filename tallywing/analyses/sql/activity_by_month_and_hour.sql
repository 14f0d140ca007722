WITH periods AS (
    SELECT 'month' AS period_kind, survey_month AS period_no FROM observations
    UNION ALL
    SELECT 'hour', start_hour FROM observations
)
SELECT period_kind, period_no,
       count(*) AS observations,
       row_number() OVER (PARTITION BY period_kind ORDER BY count(*) DESC, period_no) = 1 AS is_peak
FROM periods
WHERE period_no IS NOT NULL
GROUP BY period_kind, period_no
