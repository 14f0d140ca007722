SELECT count(*) FILTER (aou_code NOT IN (SELECT aou_code FROM ({{warehouse/dim_species}}))) AS orphaned_aou,
       count(*) FILTER (plot_name NOT IN (SELECT plot_name FROM ({{warehouse/dim_plot}}))) AS orphaned_plot,
       count(*) FILTER (date_key NOT BETWEEN 20150101 AND 20301231) AS orphaned_date
FROM ({{warehouse/fact_observations}})
