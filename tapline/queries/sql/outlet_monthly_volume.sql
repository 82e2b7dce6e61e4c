SELECT outlet_id, year, month, sum(volume_liters) AS total_liters
FROM silver_transactions
GROUP BY ALL
