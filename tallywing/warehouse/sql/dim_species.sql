WITH candidates AS (
    SELECT aou_code, common_name, scientific_name,
           TRY_CAST(regexp_extract(COLUMNS('^(accepted_tsn|taxon_code)$'),
                                   '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS "\1",
           (COLUMNS('^(.*_status)$') = 'True') IS TRUE AS "\1"
    FROM ({{warehouse/trimmed_rows}})
    WHERE aou_code IS NOT NULL AND common_name IS NOT NULL AND scientific_name IS NOT NULL
)
SELECT DISTINCT ON (aou_code) *
FROM candidates
ORDER BY common_name, scientific_name, pif_watchlist_status DESC, regional_stewardship_status DESC,
         accepted_tsn NULLS LAST, taxon_code NULLS LAST
