SELECT distributor_id, count(*) AS n_lines, sum(volume_liters) AS total_liters
FROM quarantine_transactions
WHERE reject_reason = 'distributor_not_in_seasonality'
GROUP BY ALL
