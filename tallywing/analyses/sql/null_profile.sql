WITH missing AS (
    SELECT count(*) - count(COLUMNS('(.*)')) AS "\1"
    FROM (
        SELECT * EXCLUDE (temperature, humidity, interval_mid_min),
               nullif(COLUMNS('^(temperature|humidity|interval_mid_min)$'), 'NaN'::DOUBLE) AS "\1"
        FROM observations
    )
)
SELECT *
FROM (UNPIVOT missing ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
