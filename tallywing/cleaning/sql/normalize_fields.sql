WITH typed AS (
    SELECT habitat_source, row_id,
           coalesce(bare_sex, 'Undetermined') AS sex,
           list_position(['False', '0', '0.0', 'True', '1', '1.0'],
                         COLUMNS('^(flyover_observed|.*_status|previously_obs|initial_.*)$')) > 3 AS "\1",
           TRY_CAST(regexp_extract(COLUMNS('^bare_(survey_year|visit)$'),
                                   '^([+-]?\d+)(\.0+)?$', 1) AS INT) AS "\1",
           TRY_CAST(regexp_extract(COLUMNS('^bare_(accepted_tsn|taxon_code)$'),
                                   '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS "\1"
    FROM ({{cleaning/stripped_rows}})
)
SELECT *, (pif_watchlist_status OR regional_stewardship_status) IS TRUE AS at_risk
FROM typed
