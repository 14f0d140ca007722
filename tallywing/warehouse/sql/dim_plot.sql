SELECT DISTINCT ON (plot_name) plot_name, site_name, admin_unit_code, sub_unit_code, location_type
FROM ({{warehouse/trimmed_rows}})
WHERE plot_name IS NOT NULL AND admin_unit_code IS NOT NULL AND location_type IS NOT NULL
ORDER BY location_type, admin_unit_code, site_name NULLS LAST, sub_unit_code NULLS LAST
