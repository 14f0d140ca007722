{{warehouse/vw_top_species}}
