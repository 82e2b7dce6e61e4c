SELECT outlet_id, max(volume_liters) AS jan_max_vol, count(*) AS jan_count,
       count(DISTINCT year) AS jan_years_present,
       sum(volume_liters * weight) / sum(weight) AS jan_weighted_mean,
       avg(volume_liters) FILTER (year = 2025) AS jan_2025_vol,
       avg(volume_liters) FILTER (year = 2024) AS jan_2024_vol
FROM weighted_lines
WHERE month = 1
GROUP BY outlet_id
