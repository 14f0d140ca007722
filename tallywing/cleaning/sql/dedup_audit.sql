SELECT *, rows_before - rows_after_sighting AS rows_removed
FROM (
    SELECT (SELECT count(*) FROM ({{cleaning/align_layouts}})) AS rows_before,
           (SELECT count(*) FROM ({{cleaning/dedup_exact}})) AS rows_after_exact,
           (SELECT count(*) FROM ({{cleaning/dedup_sightings}})) AS rows_after_sighting
)
