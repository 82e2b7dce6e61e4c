SELECT * EXCLUDE (latitude, longitude)
FROM silver_coordinates JOIN poi_counts_by_place USING (latitude, longitude)
