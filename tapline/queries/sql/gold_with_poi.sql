SELECT outlet_id, outlet_type, outlet_size, total_volume, latitude, longitude,
       p.* EXCLUDE (latitude, longitude)
FROM gold_feature_store LEFT JOIN poi_counts_by_place p USING (latitude, longitude)
