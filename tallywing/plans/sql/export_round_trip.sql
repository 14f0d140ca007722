SELECT
{{plans/exported_columns}}
FROM observations
