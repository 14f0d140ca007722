WITH readings AS (
    SELECT habitat_source, round_even(temperature * 10, 0)::BIGINT AS tenths
    FROM observations
    WHERE isfinite(temperature)
),
bins AS (
    SELECT habitat_source,
           min(tenths) - if(min(tenths) = max(tenths), 5, 0) AS lo,
           max(tenths) + if(min(tenths) = max(tenths), 5, 0) AS hi,
           unnest(range(30))::INT AS bin_no
    FROM readings
    GROUP BY habitat_source
)
SELECT habitat_source, bin_no,
       (lo + bin_no * (hi - lo) / 30) / 10 AS bin_low,
       (lo + (bin_no + 1) * (hi - lo) / 30) / 10 AS bin_high,
       count(*) FILTER (30 * (tenths - lo) >= bin_no * (hi - lo)
                        AND (30 * (tenths - lo) < (bin_no + 1) * (hi - lo) OR bin_no = 29)) AS observations
FROM bins JOIN readings USING (habitat_source)
GROUP BY habitat_source, bin_no, lo, hi
