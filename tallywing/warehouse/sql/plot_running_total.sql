SELECT plot_name, date_key,
       count(*) AS daily_count,
       sum(count(*)) OVER (PARTITION BY plot_name ORDER BY date_key)::BIGINT AS running_total
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_plot}}) USING (plot_name)
JOIN ({{warehouse/calendar}}) USING (date_key)
GROUP BY plot_name, date_key
