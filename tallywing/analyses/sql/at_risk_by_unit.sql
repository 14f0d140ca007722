SELECT admin_unit_code,
       count(*) FILTER (at_risk) AS at_risk_observations,
       count(*) FILTER (NOT at_risk) AS other_observations,
       count(DISTINCT common_name) FILTER (at_risk) AS at_risk_species,
       row_number() OVER (ORDER BY at_risk_observations DESC, admin_unit_code)::INT AS place
FROM observations
WHERE admin_unit_code IS NOT NULL
GROUP BY admin_unit_code
