WITH readings AS ({{cleaning/readings}}),
fences AS (
    SELECT habitat_source,
           quantile_cont(temperature, 0.25) AS q1,
           quantile_cont(temperature, 0.75) AS q3,
           round_even((q1 - 1.5 * (q3 - q1)) * 10, 0) / 10 AS lower_fence,
           round_even((q3 + 1.5 * (q3 - q1)) * 10, 0) / 10 AS upper_fence
    FROM readings
    GROUP BY habitat_source
)
SELECT habitat_source, row_id,
       CASE WHEN r.temperature IS NOT NULL
            THEN round_even(least(greatest(r.temperature, lower_fence), upper_fence) * 10, 0) / 10
       END AS temperature,
       lower_fence, upper_fence,
       coalesce(r.temperature NOT BETWEEN lower_fence AND upper_fence, false) AS capped
FROM readings r JOIN fences USING (habitat_source)
