SELECT outlet_id, avg(n_orders) AS avg_monthly_reorders
FROM (SELECT outlet_id, year, month, count(*) AS n_orders FROM transaction_history GROUP BY ALL)
WHERE outlet_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
