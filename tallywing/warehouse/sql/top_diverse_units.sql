WITH groups AS (
    SELECT admin_unit_code, habitat_source, survey_year,
           count(*) AS total_observations,
           count(DISTINCT aou_code) AS unique_species,
           count(DISTINCT aou_code) FILTER (at_risk) AS at_risk_species,
           sum(temperature * 10)::BIGINT AS tenths,
           count(temperature) AS readings
    FROM ({{warehouse/fact_observations}})
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY unique_species DESC, admin_unit_code, habitat_source, survey_year)::INT
           AS place,
       * EXCLUDE (tenths, readings),
       (sign(tenths) * ((2 * abs(tenths) + readings) // (2 * readings)) * 0.1)::DECIMAL(5, 1) AS avg_temp_c
FROM groups
QUALIFY place <= 10
