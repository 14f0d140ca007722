WITH counted AS (
    SELECT admin_unit_code, aou_code, grouping(aou_code) AS is_park,
           count(DISTINCT survey) FILTER (habitat_source = 'Forest') AS f,
           count(DISTINCT survey) FILTER (habitat_source = 'Grassland') AS g
    FROM ({{analyses/survey_rows}})
    WHERE admin_unit_code IS NOT NULL AND habitat_source IN ('Forest', 'Grassland')
    GROUP BY GROUPING SETS ((admin_unit_code), (admin_unit_code, aou_code))
),
compared AS (SELECT *, f * g / (f + g) AS weight FROM counted WHERE is_park = 1 AND f > 0 AND g > 0),
rates AS (
    SELECT seen.aou_code,
           sum(seen.f)::BIGINT AS forest_surveys,
           sum(seen.g)::BIGINT AS grassland_surveys,
           coalesce(sum(weight * seen.f / park.f), 0) / (SELECT sum(weight) FROM compared)
               AS forest_rate,
           coalesce(sum(weight * seen.g / park.g), 0) / (SELECT sum(weight) FROM compared)
               AS grassland_rate
    FROM counted AS seen LEFT JOIN compared AS park USING (admin_unit_code)
    WHERE seen.aou_code IS NOT NULL
    GROUP BY 1
)
SELECT *, forest_rate / nullif(forest_rate + grassland_rate, 0) AS forest_affinity FROM rates
