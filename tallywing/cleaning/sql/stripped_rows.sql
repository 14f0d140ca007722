-- The raw rows, and beside each column that is parsed or labelled its text without padding.
SELECT *,
       regexp_replace(
           COLUMNS('^(survey_.*|.*_time|visit|accepted_tsn|taxon_code|sex|temperature|humidity)$'),
           '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS "bare_\1",
       regexp_replace(
           COLUMNS('^(sky|distance|wind|disturbance|interval_length)$'),
           '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS "bare_\1"
FROM ({{cleaning/align_layouts}})
