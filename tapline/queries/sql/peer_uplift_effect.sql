SELECT outlet_id, potential_before_peer, maximum_monthly_liters,
       maximum_monthly_liters - potential_before_peer AS uplift
FROM peer_benchmark
WHERE uplift > 0.01e0
