SELECT plot_name, admin_unit_code, habitat_source,
       count(DISTINCT scientific_name) AS unique_species,
       row_number() OVER (ORDER BY unique_species DESC, plot_name, admin_unit_code, habitat_source)::INT
           AS place
FROM ({{analyses/default_selection}})
WHERE plot_name IS NOT NULL
GROUP BY plot_name, admin_unit_code, habitat_source
QUALIFY place <= 20
