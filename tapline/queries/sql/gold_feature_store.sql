SELECT f.*, j.* EXCLUDE (outlet_id), r.avg_monthly_reorders, o.outlet_size, o.cooler_count,
       o.outlet_type, latitude, longitude, distributor_id, seasonality_score, size_mult,
           cooler_mult,
       k.sku06_mean_vol, sku06_max_vol, sku06_share, sku06_jan_weighted_mean, sku06_peer_gap
FROM outlet_features f
JOIN avg_monthly_reorders r USING (outlet_id)
JOIN silver_outlets o USING (outlet_id)
JOIN outlet_seasonality USING (outlet_id)
JOIN capacity_multipliers USING (outlet_id)
JOIN focus_sku_peer_gap USING (outlet_id)
LEFT JOIN january_features j USING (outlet_id)
LEFT JOIN focus_sku_features k USING (outlet_id)
LEFT JOIN silver_coordinates USING (outlet_id)
