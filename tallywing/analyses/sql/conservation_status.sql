SELECT CASE WHEN pif_watchlist_status AND regional_stewardship_status THEN 'Both Watchlists'
            WHEN pif_watchlist_status THEN 'PIF Watchlist'
            WHEN regional_stewardship_status THEN 'Regional Priority'
            ELSE 'Not At-Risk' END AS status,
       count(DISTINCT (common_name, pif_watchlist_status, regional_stewardship_status)) AS species_count
FROM ({{analyses/default_selection}})
GROUP BY status
