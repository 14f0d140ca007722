SELECT observer_name, count(*) AS total_obs, floor(avg(count(*)) OVER ())::BIGINT AS avg_obs
FROM ({{warehouse/fact_observations}})
GROUP BY observer_name
QUALIFY total_obs > avg_obs
