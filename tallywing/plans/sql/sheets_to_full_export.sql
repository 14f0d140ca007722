SELECT
{{plans/exported_columns}}
FROM ({{cleaning/clean_rows}})
