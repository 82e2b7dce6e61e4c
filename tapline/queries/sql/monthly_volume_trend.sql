SELECT (row_number() OVER (ORDER BY year, month))::INTEGER AS position, year, month,
       printf('%d-%02d', year, month) AS period, sum(volume_liters) AS total_liters
FROM silver_transactions
GROUP BY year, month
