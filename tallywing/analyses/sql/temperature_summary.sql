WITH in_tenths AS (
    SELECT habitat_source,
           count(t) AS readings,
           avg(t) AS mean_temp,
           sqrt((count(t) * sum(t * t) - sum(t) * sum(t)) / nullif(count(t) * (count(t) - 1), 0))
               AS std_temp,
           min(t) AS min_temp,
           quantile_cont(t, 0.25) AS q1_temp,
           quantile_cont(t, 0.5) AS median_temp,
           quantile_cont(t, 0.75) AS q3_temp,
           max(t) AS max_temp
    FROM (
        SELECT habitat_source,
               CASE WHEN isfinite(temperature) THEN round_even(temperature * 10, 0)::BIGINT END AS t
        FROM observations
    )
    GROUP BY habitat_source
)
SELECT habitat_source, readings, round_even(COLUMNS('^(.*_temp)$')::DOUBLE, 0) / 10 AS "\1"
FROM in_tenths
