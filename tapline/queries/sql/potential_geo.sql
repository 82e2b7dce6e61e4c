SELECT outlet_id, latitude, longitude, maximum_monthly_liters
FROM silver_coordinates JOIN peer_benchmark USING (outlet_id)
