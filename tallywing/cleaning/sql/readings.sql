-- Each row's temperature and humidity as finite numbers.
WITH numbers AS (
    SELECT habitat_source, row_id, admin_unit_code,
           TRY_CAST(regexp_extract(COLUMNS('^bare_(temperature|humidity)$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS "\1"
    FROM ({{cleaning/stripped_rows}})
)
SELECT * REPLACE (CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
                  CASE WHEN isfinite(humidity) THEN humidity END AS humidity)
FROM numbers
