-- The staged rows without surrounding spaces, blanks being null.
SELECT nullif(regexp_replace(COLUMNS('(.*)'), '^ +| +$', '', 'g'), '') AS "\1"
FROM staging_rows
