-- What CSV keeps of the 43 clean columns: all but empty text and non-finite numbers.
nullif(COLUMNS('^(.*_unit_code|aou_code|.*_name|.*_time|.*_clean|location_type|observer|sex|season)$'), '')
    AS "\1",
nullif(COLUMNS('^(interval_length|id_method|distance|sky|wind.*|disturbance.*|.*source.*)$'), '')
    AS "\1",
list_filter([COLUMNS('^(temperature|humidity|interval_mid_min)$')], lambda value: isfinite(value))[1]
    AS "\1",
survey_year, survey_date, visit, flyover_observed, accepted_tsn, taxon_code, pif_watchlist_status,
regional_stewardship_status, previously_obs, initial_three_min_cnt, survey_month, start_hour,
distance_rank, at_risk
