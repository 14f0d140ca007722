WITH selected AS ({{analyses/default_selection}}),
ranked AS (
    SELECT common_name, row_number() OVER (ORDER BY count(*) DESC, common_name)::INT AS place
    FROM selected
    WHERE common_name IS NOT NULL
    GROUP BY 1
)
SELECT place, common_name, sex, count(*) AS observations
FROM selected JOIN ranked USING (common_name)
WHERE place <= 12 AND sex IN ('Male', 'Female', 'Undetermined')
GROUP BY ALL
