SELECT count(*) AS n_outlets, min(maximum_monthly_liters) AS min_potential,
       max(maximum_monthly_liters) AS max_potential,
       median(maximum_monthly_liters) AS median_potential,
       count(*) FILTER (maximum_monthly_liters > potential_before_peer) AS n_lifted
FROM peer_benchmark
