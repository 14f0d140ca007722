WITH seen AS (
    SELECT DISTINCT plot_name, survey_year, visit AS seen_on, scientific_name FROM observations
),
visits AS (SELECT DISTINCT plot_name, survey_year, seen_on AS visit FROM seen)
SELECT plot_name, survey_year, visit,
       count(DISTINCT scientific_name) FILTER (seen_on = visit) AS visit_species,
       count(DISTINCT scientific_name) - count(DISTINCT scientific_name) FILTER (seen_on < visit)
           AS new_species,
       count(DISTINCT scientific_name) AS cumulative_species
FROM visits JOIN seen USING (plot_name, survey_year)
WHERE seen_on <= visit
GROUP BY plot_name, survey_year, visit
