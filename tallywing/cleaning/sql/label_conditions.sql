SELECT habitat_source, row_id,
       CASE WHEN bare_sky = 'Clear or Few Clouds' THEN 'Clear'
            WHEN bare_sky = 'Cloudy/Overcast' THEN 'Overcast'
            WHEN bare_sky IN ('Partly Cloudy', 'Mist/Drizzle', 'Fog', 'Rain') THEN bare_sky
            ELSE 'Other' END AS sky_clean,
       bare_distance AS distance_clean,
       list_position(['<= 50 Meters', '50 - 100 Meters', '> 100 Meters'], bare_distance) AS distance_rank,
       CASE WHEN coalesce(bare_wind, '') = '' THEN 'Unknown'
            WHEN lower(wind) LIKE '%calm%' THEN 'Calm'
            WHEN wind LIKE '%1-3%' THEN 'Light Air'
            WHEN wind LIKE '%4-7%' THEN 'Light Breeze'
            WHEN wind LIKE '%8-12%' THEN 'Gentle Breeze'
            ELSE 'Strong' END AS wind_category,
       CASE WHEN coalesce(bare_disturbance, '') = '' THEN 'Unknown'
            WHEN lower(disturbance) LIKE '%no effect%' THEN 'None'
            WHEN lower(disturbance) LIKE '%slight%' THEN 'Slight'
            WHEN lower(disturbance) LIKE '%moderate%' THEN 'Moderate'
            WHEN regexp_matches(lower(disturbance), 'major|high') THEN 'High'
            ELSE 'Other' END AS disturbance_level,
       list_position(['0-2.5 min', '2.5 - 5 min', '5 - 7.5 min', '7.5 - 10 min'], bare_interval_length)
           * 2.5::DOUBLE - 1.25 AS interval_mid_min
FROM ({{cleaning/stripped_rows}})
