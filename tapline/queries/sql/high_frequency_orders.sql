SELECT outlet_id, year, month, sku_id, count(*) AS order_count
FROM transaction_history
WHERE outlet_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 5
