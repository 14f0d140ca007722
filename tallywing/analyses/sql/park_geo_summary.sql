WITH located AS ({{analyses/located_rows}}),
most_seen AS (
    SELECT admin_unit_code, common_name AS top_species
    FROM located
    WHERE common_name IS NOT NULL
    GROUP BY admin_unit_code, common_name
    QUALIFY row_number() OVER (PARTITION BY admin_unit_code ORDER BY count(*) DESC, common_name) = 1
)
SELECT admin_unit_code, park_name, state_code, lat, lon,
       count(common_name) AS observations,
       count(DISTINCT scientific_name) AS unique_species,
       count(*) FILTER (at_risk) AS at_risk_observations,
       round_even(1000 * count(*) FILTER (at_risk) / nullif(count(common_name), 0), 0) / 10 AS at_risk_pct,
       round_even(avg(round_even(temperature * 10, 0)) FILTER (isfinite(temperature)), 0) / 10 AS avg_temp,
       round_even(avg(round_even(humidity * 10, 0)) FILTER (isfinite(humidity)), 0) / 10 AS avg_humidity,
       top_species
FROM located LEFT JOIN most_seen USING (admin_unit_code)
GROUP BY admin_unit_code, park_name, state_code, lat, lon, top_species
