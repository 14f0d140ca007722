WITH readings AS ({{cleaning/readings}}),
medians AS (
    SELECT habitat_source, admin_unit_code,
           (quantile_disc(humidity, 0.5) - quantile_disc(-humidity, 0.5)) / 2 AS middle
    FROM readings
    GROUP BY ALL
)
SELECT habitat_source, row_id, admin_unit_code,
       round_even(coalesce(r.humidity, middle) * 10, 0) / 10 AS humidity,
       r.humidity IS NULL AND middle IS NOT NULL AS imputed
FROM readings r LEFT JOIN medians USING (habitat_source, admin_unit_code)
