SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
FROM ({{cleaning/clean_rows}})
GROUP BY ALL
