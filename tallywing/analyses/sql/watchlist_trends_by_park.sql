WITH flagged AS (
    SELECT admin_unit_code, year(survey_date)::INT AS calendar_year, survey, aou_code,
           unnest(['PIF Watchlist', 'Regional Priority']) AS list_name,
           unnest([pif_watchlist_status, regional_stewardship_status]) AS flag
    FROM ({{analyses/survey_rows}})
    WHERE admin_unit_code IS NOT NULL
),
listed AS (
    SELECT *, CASE WHEN bool_or(flag) OVER (PARTITION BY aou_code, list_name) THEN aou_code END AS code
    FROM flagged
),
years AS (
    SELECT admin_unit_code, calendar_year, list_name,
           count(DISTINCT survey) AS surveys,
           count(DISTINCT survey) FILTER (code IS NOT NULL) AS listed_surveys,
           count(DISTINCT code) AS listed_species,
           coalesce(list(DISTINCT code) FILTER (code IS NOT NULL), []) AS codes
    FROM listed
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(calendar_year) OVER earlier AS compared_year, lag(codes) OVER earlier AS former
    FROM years
    WINDOW earlier AS (PARTITION BY admin_unit_code, list_name ORDER BY calendar_year)
)
SELECT admin_unit_code, calendar_year, list_name, surveys, listed_surveys, listed_species,
       listed_surveys / surveys AS listed_share, compared_year,
       len(list_distinct(codes || former)) - len(former) AS gained_species,
       gained_species + len(former) - listed_species AS lost_species
FROM compared
