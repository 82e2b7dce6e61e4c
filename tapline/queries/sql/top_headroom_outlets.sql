SELECT (row_number() OVER (ORDER BY headroom DESC, outlet_id))::INTEGER AS position, *
FROM (
    SELECT outlet_id, outlet_type, outlet_size, mean_monthly_vol, maximum_monthly_liters,
           maximum_monthly_liters - mean_monthly_vol AS headroom
    FROM peer_benchmark JOIN outlet_features USING (outlet_id)
)
QUALIFY position <= 200
