SELECT floor(latitude * 20)::INTEGER AS cell_row, floor(longitude * 20)::INTEGER AS cell_col,
       count(*) AS n_outlets, sum(maximum_monthly_liters) AS total_potential,
       avg(maximum_monthly_liters) AS mean_potential, max(maximum_monthly_liters) AS max_potential
FROM main_sites JOIN peer_benchmark USING (outlet_id)
GROUP BY ALL
