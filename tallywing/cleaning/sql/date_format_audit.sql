WITH tried AS (
    SELECT habitat_source, source_sheet, bare_survey_date AS written,
           list_transform([
               try_strptime(regexp_extract(written, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1), '%Y-%m-%d'),
               try_strptime(regexp_extract(written, '^(\d\d?/\d\d?/\d{4})([ T]|$)', 1), '%m/%d/%Y'),
               try_strptime(regexp_extract(written, '^(\d\d?/\d\d?/\d{4})([ T]|$)', 1), '%d/%m/%Y'),
               try_strptime(regexp_extract(written, '^(\d{4}/\d\d/\d\d)([ T]|$)', 1), '%Y/%m/%d')
           ], lambda moment: CASE WHEN year(moment) > 0 THEN moment::DATE END) AS days
    FROM ({{cleaning/stripped_rows}})
)
SELECT habitat_source, source_sheet,
       CASE WHEN days[1] IS NOT NULL THEN 'yyyy-MM-dd' WHEN days[2] IS NOT NULL THEN 'M/d/yyyy'
            WHEN days[3] IS NOT NULL THEN 'd/M/yyyy' WHEN days[4] IS NOT NULL THEN 'yyyy/MM/dd'
            WHEN written <> '' THEN 'unreadable' ELSE 'missing' END AS date_format,
       count(*) AS row_count,
       count(*) FILTER (days[2] <> days[3]) AS ambiguous_rows,
       min(list_any_value(days)) AS first_date,
       max(list_any_value(days)) AS last_date
FROM tried
GROUP BY ALL
