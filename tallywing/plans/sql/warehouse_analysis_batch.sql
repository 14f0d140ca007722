SELECT 'seasonal_yoy' AS analysis, count(*) AS row_count FROM ({{warehouse/seasonal_yoy}})
UNION ALL SELECT 'plot_running_total', count(*) FROM ({{warehouse/plot_running_total}})
UNION ALL SELECT 'richness_by_habitat', count(*) FROM ({{warehouse/richness_by_habitat}})
UNION ALL SELECT 'sex_ratio', count(*) FROM ({{warehouse/sex_ratio}})
UNION ALL SELECT 'distance_by_season', count(*) FROM ({{warehouse/distance_by_season}})
UNION ALL SELECT 'top_method_by_location', count(*) FROM ({{warehouse/top_method_by_location}})
UNION ALL SELECT 'flyover_pct', count(*) FROM ({{warehouse/flyover_pct}})
UNION ALL SELECT 'busy_observers', count(*) FROM ({{warehouse/busy_observers}})
UNION ALL SELECT 'richness_by_visit', count(*) FROM ({{warehouse/richness_by_visit}})
UNION ALL SELECT 'watchlist_ranking', count(*) FROM ({{warehouse/watchlist_ranking}})
UNION ALL SELECT 'year_month_richness', count(*) FROM ({{warehouse/year_month_richness}})
