-- Every sheet row with all rules applied, before any deduplication.
SELECT *
FROM (
    SELECT habitat_source, row_id, admin_unit_code, sub_unit_code, site_name, plot_name,
           location_type, observer, interval_length, id_method, distance, common_name,
           scientific_name, aou_code, sky, wind, disturbance, source_sheet
    FROM ({{cleaning/align_layouts}})
)
JOIN ({{cleaning/parse_dates_times}}) USING (habitat_source, row_id)
JOIN ({{cleaning/normalize_fields}}) USING (habitat_source, row_id)
JOIN ({{cleaning/label_conditions}}) USING (habitat_source, row_id)
JOIN (
    SELECT habitat_source, row_id, temperature FROM ({{cleaning/cap_temperature_outliers}})
) USING (habitat_source, row_id)
JOIN (
    SELECT habitat_source, row_id, humidity FROM ({{cleaning/impute_humidity}})
) USING (habitat_source, row_id)
