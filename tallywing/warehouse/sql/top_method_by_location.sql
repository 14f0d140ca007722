SELECT location_type, id_method,
       count(*) AS cnt,
       rank() OVER (PARTITION BY location_type ORDER BY count(*) DESC)::INT AS rnk
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_plot}}) USING (plot_name)
GROUP BY location_type, id_method
QUALIFY rnk = 1
