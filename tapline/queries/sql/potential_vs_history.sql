SELECT outlet_id, mean_monthly_vol, maximum_monthly_liters
FROM peer_benchmark JOIN outlet_features USING (outlet_id)
