SELECT province, sum(volume_liters) AS total_liters,
       100 * total_liters / sum(total_liters) OVER () AS share_pct
FROM silver_transactions JOIN provinces USING (distributor_id)
GROUP BY province
