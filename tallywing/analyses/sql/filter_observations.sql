SELECT *
FROM ({{analyses/default_selection}})
WHERE habitat_source = 'Forest' AND survey_year BETWEEN 2018 AND 2022 AND at_risk
