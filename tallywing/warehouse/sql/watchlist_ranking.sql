SELECT scientific_name, count(*) AS sightings, rank() OVER (ORDER BY count(*) DESC)::INT AS rnk
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_species}}) USING (aou_code)
WHERE pif_watchlist_status
GROUP BY scientific_name
