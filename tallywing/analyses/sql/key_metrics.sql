SELECT count(*) AS total_observations,
       count(DISTINCT common_name) AS common_names,
       count(DISTINCT scientific_name) AS scientific_names,
       count(DISTINCT common_name) FILTER (pif_watchlist_status) AS pif_species,
       count(DISTINCT common_name) FILTER (at_risk) AS at_risk_species,
       count(DISTINCT observer) AS observers,
       count(DISTINCT plot_name) AS plots
FROM observations
