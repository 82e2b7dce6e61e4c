SELECT outlet_id, avg(volume_liters) AS sku06_mean_vol, max(volume_liters) AS sku06_max_vol,
       sum(volume_liters) AS sku06_total_vol, count(DISTINCT month) AS sku06_active_months,
       sku06_total_vol / (total_liters + 1e-6) AS sku06_share,
       sum(volume_liters * weight) FILTER (month = 1) / sum(weight) FILTER (month = 1)
           AS sku06_jan_weighted_mean,
       max(volume_liters) FILTER (month = 1) AS sku06_jan_max
FROM weighted_lines JOIN outlet_totals USING (outlet_id)
WHERE sku_id = 'SKU_06'
GROUP BY outlet_id, total_liters
