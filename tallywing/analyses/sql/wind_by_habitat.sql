SELECT wind_category,
       list_position(['Calm', 'Light Air', 'Light Breeze', 'Gentle Breeze', 'Strong'], wind_category)
           AS wind_order,
       count(*) FILTER (habitat_source = 'Forest') AS forest,
       count(*) FILTER (habitat_source = 'Grassland') AS grassland
FROM observations
WHERE wind_order IS NOT NULL
GROUP BY wind_category
