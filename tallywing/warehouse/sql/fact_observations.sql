SELECT * EXCLUDE (outcome)
FROM ({{warehouse/typed_rows}})
WHERE outcome = 'admitted'
