SELECT total_observations, common_names AS unique_species, at_risk_species, pif_species,
       richest.admin_unit_code AS richest_unit,
       richest.habitat_source AS richest_habitat,
       richest.unique_species AS richest_species,
       peak_month, peak_hour, top_species, common_wind,
       (SELECT admin_unit_code FROM observations WHERE at_risk AND admin_unit_code IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT common_name) DESC, 1 LIMIT 1) AS most_at_risk_unit,
       (SELECT sky_clean FROM observations
        GROUP BY 1 ORDER BY count(DISTINCT scientific_name) DESC, 1 LIMIT 1) AS best_sky,
       (SELECT round(nullif(corr(temperature, humidity), 'NaN'::DOUBLE), 3) FROM observations
        WHERE isfinite(temperature) AND isfinite(humidity)) AS pearson_r
FROM ({{analyses/key_metrics}})
POSITIONAL JOIN ({{analyses/peak_values}})
POSITIONAL JOIN (SELECT * FROM ({{analyses/unit_richness}}) WHERE place = 1) richest
