SELECT plot_name,
       count(DISTINCT scientific_name) AS unique_species,
       row_number() OVER (ORDER BY unique_species DESC, plot_name)::INT AS place
FROM observations
WHERE plot_name IS NOT NULL
GROUP BY plot_name
QUALIFY place <= 15
