SELECT admin_unit_code, habitat_source, aou_code, common_name, scientific_name,
       pif_watchlist_status, regional_stewardship_status,
       count(*) AS observations,
       count(DISTINCT date_key) AS survey_days
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_species}}) USING (aou_code)
GROUP BY ALL
