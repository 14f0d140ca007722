SELECT 'staging' AS table_name, count(*) AS row_count FROM staging_rows
UNION ALL SELECT 'fact_observations', count(*) FROM ({{warehouse/fact_observations}})
UNION ALL SELECT 'dim_species', count(*) FROM ({{warehouse/dim_species}})
UNION ALL SELECT 'dim_plot', count(*) FROM ({{warehouse/dim_plot}})
UNION ALL SELECT 'dim_observer', count(DISTINCT observer) FROM ({{warehouse/trimmed_rows}})
UNION ALL SELECT 'dim_admin_unit', count(*) FROM parks
