WITH staging_rows AS (
    SELECT COLUMNS(* EXCLUDE (row_id, at_risk))::VARCHAR, if(at_risk, 'True', 'False') AS at_risk
    FROM ({{plans/clean_observations}})
)
SELECT * FROM ({{warehouse/vw_diversity_by_unit}})
