SELECT count(*) AS total_observations,
       min(survey_date) AS first_date,
       max(survey_date) AS last_date,
       count(DISTINCT scientific_name) AS unique_species,
       count(DISTINCT common_name) FILTER (at_risk) AS at_risk_species,
       count(DISTINCT common_name) FILTER (pif_watchlist_status) AS pif_species,
       count(DISTINCT admin_unit_code) AS admin_units
FROM ({{analyses/default_selection}})
