SELECT row_number() OVER (ORDER BY count(*) DESC, common_name)::INT AS place,
       common_name,
       count(*) AS observations,
       bool_or(at_risk) AS at_risk
FROM ({{analyses/default_selection}})
WHERE common_name IS NOT NULL
GROUP BY common_name
QUALIFY place <= 25
