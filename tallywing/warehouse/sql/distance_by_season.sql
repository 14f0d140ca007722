SELECT distance, season, count(*) AS observations
FROM ({{warehouse/fact_observations}})
GROUP BY ALL
