SELECT admin_unit_code, habitat_source,
       unnest(['At_Risk_Obs', 'Safe_Obs']) AS status,
       unnest([count(*) FILTER (at_risk), count(*) FILTER (NOT at_risk)]) AS observations,
       count(DISTINCT common_name) FILTER (at_risk) AS at_risk_species
FROM ({{analyses/default_selection}})
GROUP BY admin_unit_code, habitat_source
