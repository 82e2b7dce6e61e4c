SELECT DISTINCT outlet_id, outlet_type, outlet_size, sku06_mean_vol,
       median(sku06_mean_vol) OVER peers AS peer_median,
       coalesce(sku06_mean_vol, min(sku06_mean_vol) OVER peers) - peer_median AS sku06_peer_gap
FROM outlet_totals
JOIN silver_outlets USING (outlet_id)
LEFT JOIN focus_sku_features USING (outlet_id)
LEFT JOIN silver_coordinates USING (outlet_id)
WINDOW peers AS (PARTITION BY outlet_type, outlet_size)
