SELECT o.outlet_id, outlet_type, outlet_size, count(peer_median) AS n_peers,
       floor(1e4 * max(peer_median) + 0.500001e0) / 1e4 AS maximum_monthly_liters
FROM (SELECT * FROM silver_outlets ANTI JOIN silver_transactions USING (outlet_id)) o
LEFT JOIN peer_benchmark USING (outlet_type, outlet_size)
GROUP BY o.outlet_id, outlet_type, outlet_size
