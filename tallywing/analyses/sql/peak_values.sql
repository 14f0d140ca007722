SELECT (SELECT month_name FROM observations WHERE month_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_month,
       (SELECT start_hour FROM observations WHERE start_hour IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_hour,
       (SELECT common_name FROM observations WHERE common_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_species,
       (SELECT wind_category FROM observations WHERE wind_category IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS common_wind
