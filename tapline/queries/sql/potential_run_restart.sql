SELECT 'bronze' AS layer, 'transactions' AS dataset, count(*) AS row_count FROM transaction_history
UNION ALL SELECT 'bronze', 'outlet_master', count(*) FROM outlet_master
UNION ALL SELECT 'bronze', 'coordinates', count(*) FROM outlet_coordinates
UNION ALL SELECT 'bronze', 'seasonality', count(*) FROM distributor_seasonality
UNION ALL SELECT 'bronze', 'holidays', count(*) FROM holiday_calendar
UNION ALL SELECT 'silver', 'transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'silver', 'outlet_master', count(*) FROM silver_outlets
UNION ALL SELECT 'silver', 'coordinates', count(*) FROM silver_coordinates
UNION ALL SELECT 'silver', 'seasonality', count(*) FROM silver_seasonality
UNION ALL SELECT 'silver', 'holidays', count(*) FROM silver_holidays
UNION ALL SELECT 'rejected', 'transactions', count(*) FROM quarantine_transactions
UNION ALL SELECT 'rejected', 'outlet_master', count(*) FROM quarantine_outlets
UNION ALL SELECT 'rejected', 'coordinates', count(*) FROM quarantine_coordinates
UNION ALL SELECT 'rejected', 'seasonality', count(*) FROM quarantine_seasonality
UNION ALL SELECT 'rejected', 'high_frequency', count(*) FROM high_frequency_orders
UNION ALL SELECT 'gold', 'outlet_gold', count(*) FROM gold_feature_store
UNION ALL SELECT 'output', 'predictions', count(*) FROM potential_full_run
