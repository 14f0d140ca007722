WITH pairs AS (
    SELECT habitat_source,
           round_even(temperature * 10, 0)::BIGINT AS t,
           round_even(humidity * 10, 0)::BIGINT AS h
    FROM ({{analyses/default_selection}})
    WHERE isfinite(temperature) AND isfinite(humidity)
),
binned AS (
    SELECT habitat_source,
           least(25 * (t - min(t) OVER ()) // greatest(max(t) OVER () - min(t) OVER (), 1), 24)::INT
               AS temperature_bin,
           least(25 * (h - min(h) OVER ()) // greatest(max(h) OVER () - min(h) OVER (), 1), 24)::INT
               AS humidity_bin
    FROM pairs
)
SELECT *, count(*) AS observations
FROM binned
GROUP BY ALL
