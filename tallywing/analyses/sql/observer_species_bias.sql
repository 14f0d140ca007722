WITH counted AS (
    SELECT observer, aou_code, (admin_unit_code, habitat_source) AS stratum
    FROM observations
    WHERE observer IS NOT NULL AND aou_code IS NOT NULL AND admin_unit_code IS NOT NULL
),
shares AS (
    SELECT stratum, aou_code, count(*) / sum(count(*)) OVER (PARTITION BY stratum) AS share
    FROM counted
    GROUP BY stratum, aou_code
),
expectations AS (
    SELECT observer, aou_code, sum(detections * share) AS expected
    FROM (SELECT observer, stratum, count(*) AS detections FROM counted GROUP BY ALL)
    JOIN shares USING (stratum)
    GROUP BY ALL
)
SELECT observer, aou_code, count(*) AS observed, expected, observed / expected AS bias_ratio
FROM counted JOIN expectations USING (observer, aou_code)
GROUP BY observer, aou_code, expected
