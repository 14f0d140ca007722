SELECT common_name, count(*) AS obs
FROM ({{analyses/default_selection}})
GROUP BY common_name
QUALIFY row_number() OVER (ORDER BY obs DESC, common_name NULLS LAST) <= 10
