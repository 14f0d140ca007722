SELECT calendar_year, calendar_month,
       count(*) AS total_sightings,
       count(DISTINCT scientific_name) AS species_count
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_species}}) USING (aou_code)
JOIN ({{warehouse/calendar}}) USING (date_key)
GROUP BY ALL
