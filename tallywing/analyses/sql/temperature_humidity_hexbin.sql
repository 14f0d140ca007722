WITH pairs AS (
    SELECT round_even(temperature * 10, 0)::HUGEINT AS t, round_even(humidity * 10, 0)::HUGEINT AS h
    FROM observations
    WHERE isfinite(temperature) AND isfinite(humidity)
),
scaled AS (
    SELECT min(t) OVER () AS t_lo, max(t) OVER () - t_lo AS t_span, greatest(t_span, 1) AS w,
           min(h) OVER () AS h_lo, max(h) OVER () - h_lo AS h_span, greatest(h_span, 1) AS v,
           30 * (t - t_lo) AS x, 17 * (h - h_lo) AS y
    FROM pairs
),
candidates AS (
    SELECT *,
           2 * round_even(x / w, 0)::INT AS x1, 2 * round_even(y / v, 0)::INT AS y1,
           2 * least(x // w, 29) + 1 AS x2, 2 * least(y // v, 16) + 1 AS y2,
           (2 * x - x1 * w) * v AS dx1, (2 * y - y1 * v) * w AS dy1,
           (2 * x - x2 * w) * v AS dx2, (2 * y - y2 * v) * w AS dy2,
           dx1 * dx1 + 3 * dy1 * dy1 < dx2 * dx2 + 3 * dy2 * dy2 AS first_wins,
           if(first_wins, x1, x2)::INT AS cell_x, if(first_wins, y1, y2)::INT AS cell_y
    FROM scaled
)
SELECT cell_x, cell_y,
       (t_lo + cell_x / 60 * t_span) / 10 AS center_temperature,
       (h_lo + cell_y / 34 * h_span) / 10 AS center_humidity,
       count(*) AS observations
FROM candidates
GROUP BY ALL
