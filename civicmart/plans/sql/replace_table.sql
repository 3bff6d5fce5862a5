FROM dim_geo
