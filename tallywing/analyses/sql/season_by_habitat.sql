SELECT season,
       list_position(['Spring', 'Summer', 'Autumn', 'Winter'], season) AS season_order,
       habitat_source,
       count(*) AS observations
FROM observations
WHERE season_order IS NOT NULL
GROUP BY ALL
