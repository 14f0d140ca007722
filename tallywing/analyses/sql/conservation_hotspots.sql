SELECT admin_unit_code, lat, lon, at_risk_observations,
       quantile_cont(at_risk_observations, 0.6) OVER () AS threshold,
       share_of_max AS richness_share, center_lat, center_lon
FROM ({{analyses/park_map_layer}})
QUALIFY at_risk_observations >= round(threshold, 6)
