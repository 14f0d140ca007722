WITH labelled AS (
    SELECT habitat_source, id_method, interval_length, distance_clean,
           CASE pif_watchlist_status WHEN true THEN 'Watchlisted' WHEN false THEN 'Not Watchlisted' END
               AS pif_watchlist_status
    FROM observations
)
SELECT column_name, category,
       count(*) AS observations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME column_name VALUE category)
GROUP BY column_name, category
