SELECT month, distributor_id, avg(seasonality_score) AS mean_score
FROM silver_seasonality
WHERE month IS NOT NULL AND distributor_id IS NOT NULL
GROUP BY ALL
