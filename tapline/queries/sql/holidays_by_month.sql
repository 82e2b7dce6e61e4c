SELECT month, avg(holiday_count) AS mean_holiday_count FROM silver_holidays GROUP BY ALL
