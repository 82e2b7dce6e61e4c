SELECT outlet_id, avg(total_liters) AS mean_vol, max(total_liters) AS max_vol,
       stddev_samp(total_liters) AS std_vol, count(*) AS n_months,
       std_vol / (mean_vol + 1e-6) AS cv, max_vol / (mean_vol + 1e-6) AS ceiling_ratio
FROM outlet_monthly_volume
GROUP BY outlet_id
