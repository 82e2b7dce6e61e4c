SELECT province, month, sum(volume_liters) AS total_liters
FROM silver_transactions JOIN provinces USING (distributor_id)
GROUP BY ALL
