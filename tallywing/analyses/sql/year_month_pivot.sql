SELECT *
FROM (
    SELECT survey_year, survey_month
    FROM observations
    WHERE survey_year IS NOT NULL AND survey_month IS NOT NULL
)
PIVOT (
    count(*) FOR survey_month IN (1 AS m01, 2 AS m02, 3 AS m03, 4 AS m04, 5 AS m05, 6 AS m06,
                                  7 AS m07, 8 AS m08, 9 AS m09, 10 AS m10, 11 AS m11, 12 AS m12)
)
