SELECT outlet_id, sum(volume_liters) AS total_volume, avg(volume_liters) AS mean_monthly_vol,
       max(volume_liters) AS max_monthly_vol, quantile_cont(volume_liters, 0.9) AS p90_vol,
       quantile_cont(volume_liters, 0.95) AS p95_vol, stddev_samp(volume_liters) AS std_vol,
       count(*) AS n_transactions, count(DISTINCT month) AS n_distinct_months,
       count(DISTINCT sku_id) AS n_distinct_skus, avg(total_bill_value) AS mean_bill_value,
       max(total_bill_value) AS max_bill_value, std_vol / (mean_monthly_vol + 1e-6) AS cv,
       max_monthly_vol / (mean_monthly_vol + 1e-6) AS ceiling_ratio,
       total_volume / (n_distinct_skus + 1e-6) AS volume_per_sku
FROM silver_transactions
GROUP BY outlet_id
