SELECT row_number() OVER (ORDER BY count(*) DESC, common_name)::INT AS place,
       common_name,
       count(*) FILTER (habitat_source = 'Forest') AS forest,
       count(*) FILTER (habitat_source = 'Grassland') AS grassland
FROM observations
WHERE common_name IS NOT NULL
GROUP BY common_name
QUALIFY place <= 12
