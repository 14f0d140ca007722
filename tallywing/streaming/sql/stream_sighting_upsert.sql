{{cleaning/dedup_sightings}}
