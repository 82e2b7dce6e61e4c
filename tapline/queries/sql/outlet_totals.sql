SELECT outlet_id, sum(volume_liters) AS total_liters FROM silver_transactions GROUP BY ALL
