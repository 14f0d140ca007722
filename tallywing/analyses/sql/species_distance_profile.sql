SELECT common_name,
       count(*) AS observations,
       count(*) FILTER (distance_rank = 1) AS near_count,
       count(*) FILTER (distance_rank = 2) AS middle_count,
       count(*) FILTER (distance_rank = 3) AS far_count,
       count(*) FILTER (flyover_observed) AS flyovers,
       near_count / nullif(near_count + middle_count + far_count, 0) AS near_share,
       100 * flyovers / count(*) AS flyover_pct
FROM observations
WHERE common_name IS NOT NULL
GROUP BY common_name
