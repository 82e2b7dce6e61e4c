SELECT row_number() OVER (ORDER BY outlet_id) AS row_id, outlet_id, maximum_monthly_liters
FROM peer_benchmark
