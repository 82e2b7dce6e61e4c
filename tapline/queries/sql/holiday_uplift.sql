SELECT avg(holiday_count) AS mean_holiday_count,
       coalesce(1 + 0.02e0 * mean_holiday_count, 1) AS holiday_uplift
FROM silver_holidays
WHERE month = 1
