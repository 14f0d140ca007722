SELECT count(*) AS total_facts,
       count(*) FILTER (flyover_observed) AS flyovers,
       100 * flyovers / nullif(total_facts, 0) AS flyover_pct
FROM ({{warehouse/fact_observations}})
