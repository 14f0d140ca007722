SELECT calendar_year, calendar_month,
       count(*) AS total_sightings,
       lag(count(*)) OVER (PARTITION BY calendar_month ORDER BY calendar_year) AS prev_year,
       total_sightings - prev_year AS yoy_change
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/calendar}}) USING (date_key)
GROUP BY calendar_year, calendar_month
