SELECT habitat_source, source_sheet, count(*) AS row_count
FROM ({{cleaning/align_layouts}})
GROUP BY ALL
