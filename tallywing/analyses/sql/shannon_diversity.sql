WITH shares AS (
    SELECT admin_unit_code, habitat_source, scientific_name,
           nullif(count(scientific_name), 0)
               / sum(count(scientific_name)) OVER (PARTITION BY admin_unit_code, habitat_source) AS p
    FROM observations
    WHERE admin_unit_code IS NOT NULL
    GROUP BY admin_unit_code, habitat_source, scientific_name
)
SELECT admin_unit_code, habitat_source,
       count(scientific_name) AS unique_species,
       coalesce(-sum(p * ln(p + 1e-12)), 0) AS shannon_h
FROM shares
GROUP BY ALL
