SELECT sku_id, sum(volume_liters) AS total_liters,
       100 * total_liters / sum(total_liters) OVER () AS share_pct
FROM silver_transactions
GROUP BY sku_id
