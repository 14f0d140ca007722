WITH selected AS ({{analyses/default_selection}})
SELECT 'species' AS chart, common_name AS category, habitat_source, count(*) AS observations
FROM selected
WHERE common_name IN (
    SELECT common_name FROM selected WHERE common_name IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15
)
GROUP BY ALL
UNION ALL
SELECT 'wind', wind_category, habitat_source, count(*)
FROM selected
WHERE wind_category IS NOT NULL
GROUP BY ALL
