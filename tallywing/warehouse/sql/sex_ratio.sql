SELECT scientific_name,
       count(*) FILTER (sex = 'Male') AS male_count,
       count(*) FILTER (sex = 'Female') AS female_count,
       male_count / nullif(female_count, 0) AS ratio
FROM ({{warehouse/fact_observations}})
JOIN ({{warehouse/dim_species}}) USING (aou_code)
WHERE sex IN ('Male', 'Female')
GROUP BY scientific_name
