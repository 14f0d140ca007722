SELECT survey_year, calendar_month, month_name, calendar.season, admin_unit_code, habitat_source,
       count(*) AS observations,
       count(DISTINCT aou_code) AS unique_species
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/calendar}}) calendar USING (date_key)
GROUP BY ALL
