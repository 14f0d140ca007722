SELECT *,
       unique_species / nullif(max(unique_species) OVER (), 0) AS share_of_max,
       avg(lat) OVER () AS center_lat,
       avg(lon) OVER () AS center_lon
FROM ({{analyses/park_geo_summary}})
