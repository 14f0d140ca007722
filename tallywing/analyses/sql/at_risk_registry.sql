SELECT common_name, scientific_name, habitat_source,
       count(*) AS observations,
       count(DISTINCT admin_unit_code) AS admin_units,
       bool_or(pif_watchlist_status) IS TRUE AS pif_watchlist,
       bool_or(regional_stewardship_status) IS TRUE AS regional_priority
FROM ({{analyses/default_selection}})
WHERE at_risk AND common_name IS NOT NULL AND scientific_name IS NOT NULL
GROUP BY common_name, scientific_name, habitat_source
