SELECT row_number() OVER (ORDER BY count(*) DESC, aou_code)::INT AS place,
       aou_code,
       count(*) AS observations
FROM ({{analyses/default_selection}})
WHERE at_risk AND aou_code IS NOT NULL
GROUP BY aou_code
QUALIFY place <= 10
