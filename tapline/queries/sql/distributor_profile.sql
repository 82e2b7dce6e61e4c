SELECT (row_number() OVER (ORDER BY sum(volume_liters) DESC, distributor_id))::INTEGER AS position,
       distributor_id, count(*) AS n_lines, sum(volume_liters) AS total_liters,
       avg(volume_liters) AS mean_liters, stddev_samp(volume_liters) AS std_liters
FROM silver_transactions
GROUP BY distributor_id
