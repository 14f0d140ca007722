-- The selected detections of parks that can be placed on the map.
SELECT *
FROM ({{analyses/default_selection}})
JOIN park_locations USING (admin_unit_code)
WHERE isfinite(lat) AND isfinite(lon)
