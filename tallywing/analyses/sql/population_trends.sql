WITH surveyed AS (SELECT *, year(survey_date) AS x FROM ({{analyses/survey_rows}})),
effort AS (SELECT habitat_source, x, count(DISTINCT survey) AS w FROM surveyed GROUP BY ALL),
seen AS (SELECT habitat_source, aou_code, x, count(*) AS n FROM surveyed GROUP BY ALL),
rates AS (
    SELECT habitat_source, aou_code, x, w, n,
           coalesce(n, 0) / w AS rate,
           x - sum(w * x) OVER species / sum(w) OVER species AS dx,
           rate - sum(n) OVER species / sum(w) OVER species AS dy
    FROM (SELECT DISTINCT habitat_source, aou_code FROM seen WHERE aou_code IS NOT NULL)
    JOIN effort USING (habitat_source)
    LEFT JOIN seen USING (habitat_source, aou_code, x)
    WINDOW species AS (PARTITION BY habitat_source, aou_code)
)
SELECT habitat_source, aou_code,
       sum(n)::BIGINT AS detections,
       count(n) AS years_seen,
       sum(n) / sum(w) AS mean_rate,
       CASE WHEN count(*) > 1 THEN sum(w * dx * dy) / sum(w * dx * dx) END AS trend
FROM rates
GROUP BY ALL
