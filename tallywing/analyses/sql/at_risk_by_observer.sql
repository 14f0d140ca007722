SELECT observer, count(DISTINCT common_name) AS at_risk_species
FROM ({{analyses/default_selection}})
WHERE at_risk AND observer IS NOT NULL
GROUP BY observer
