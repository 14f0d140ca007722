SELECT outcome, count(*) AS row_count
FROM ({{warehouse/typed_rows}})
GROUP BY outcome
