SELECT admin_unit_code, habitat_source,
       count(*) AS row_count,
       count(*) FILTER (flyover_observed) AS flyovers,
       round_even(1000 * flyovers / row_count, 0) / 10 AS flyover_rate
FROM ({{analyses/default_selection}})
GROUP BY admin_unit_code, habitat_source
