WITH counts AS (
    SELECT admin_unit_code,
           count(*) AS detections,
           count(DISTINCT scientific_name) AS species,
           count(DISTINCT common_name) FILTER (at_risk) AS listed
    FROM observations
    GROUP BY ALL
),
effort AS (
    SELECT admin_unit_code, count(DISTINCT survey) AS visits FROM ({{analyses/survey_rows}}) GROUP BY ALL
),
shares AS (
    SELECT admin_unit_code, count(*) / sum(count(*)) OVER (PARTITION BY admin_unit_code) AS p
    FROM observations
    WHERE scientific_name IS NOT NULL
    GROUP BY admin_unit_code, scientific_name
),
diversity AS (SELECT admin_unit_code, -sum(p * ln(p + 1e-12)) AS shannon_h FROM shares GROUP BY ALL)
SELECT admin_unit_code, admin_unit_name, region_name,
       coalesce(detections, 0) AS observations,
       coalesce(visits, 0) AS surveys,
       coalesce(species, 0) AS unique_species,
       coalesce(listed, 0) AS at_risk_species,
       shannon_h,
       rank() OVER (PARTITION BY region_name ORDER BY unique_species DESC)::INT AS region_rank
FROM parks
LEFT JOIN counts USING (admin_unit_code)
LEFT JOIN effort USING (admin_unit_code)
LEFT JOIN diversity USING (admin_unit_code)
