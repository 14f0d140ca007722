SELECT row_number() OVER (ORDER BY count(*) DESC, common_name)::INT AS place,
       common_name,
       count(*) FILTER (sex = 'Male') AS male,
       count(*) FILTER (sex = 'Female') AS female,
       count(*) FILTER (sex = 'Undetermined') AS undetermined
FROM observations
WHERE common_name IS NOT NULL AND sex IN ('Male', 'Female', 'Undetermined')
GROUP BY common_name
QUALIFY place <= 10
