SELECT 'volume_histograms' AS table_name, count(*) AS row_count FROM volume_histograms
UNION ALL SELECT 'volume_bill_sample', least(count(*), 5000) FROM silver_transactions
UNION ALL SELECT 'monthly_volume_trend', count(*) FROM monthly_volume_trend
UNION ALL SELECT 'sku_volume_share', count(*) FROM sku_volume_share
UNION ALL SELECT 'distributor_profile', count(*) FROM distributor_profile
UNION ALL SELECT 'volume_box_by_distributor', count(*) FROM volume_box_by_distributor
UNION ALL SELECT 'province_volume_share', count(*) FROM province_volume_share
UNION ALL SELECT 'province_month_volume', count(*) FROM province_month_volume
UNION ALL SELECT 'demand_censoring_stats', count(*) FROM demand_censoring_stats
UNION ALL SELECT 'outlet_mix', count(*) FROM outlet_mix
UNION ALL SELECT 'outlet_histograms', count(*) FROM outlet_histograms
UNION ALL SELECT 'cooler_box_by_size', count(*) FROM cooler_box_by_size
UNION ALL SELECT 'outlet_geo_volume', count(*) FROM outlet_geo_volume
UNION ALL SELECT 'seasonality_pivot', count(*) FROM seasonality_pivot
UNION ALL SELECT 'holidays_by_month', count(*) FROM holidays_by_month
UNION ALL SELECT 'outlet_anomalies', count(*) FROM demand_censoring_stats
