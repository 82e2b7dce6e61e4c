WITH datasets(source_dataset, raw_rows, clean_rows, reasons) AS (
    SELECT 'transactions', (SELECT count(*) FROM transaction_history),
           (SELECT count(*) FROM silver_transactions),
           ['null_mandatory_field', 'exact_copy_duplicate', 'non_positive_volume',
            'non_positive_bill_value', 'year_out_of_range', 'month_out_of_range',
            'bad_outlet_id_format', 'bad_distributor_id_format', 'outlet_id_not_in_master',
            'distributor_not_in_seasonality']
    UNION ALL
    SELECT 'outlet_master', (SELECT count(*) FROM outlet_master),
           (SELECT count(*) FROM silver_outlets),
           ['null_mandatory_field', 'duplicate_outlet', 'bad_outlet_id_format']
    UNION ALL
    SELECT 'coordinates', (SELECT count(*) FROM outlet_coordinates),
           (SELECT count(*) FROM silver_coordinates),
           ['null_mandatory_field', 'latitude_outside_sri_lanka', 'longitude_outside_sri_lanka']
    UNION ALL
    SELECT 'seasonality', (SELECT count(*) FROM distributor_seasonality),
           (SELECT count(*) FROM silver_seasonality), ['invalid_seasonality_index']
), failures AS (
    SELECT source_dataset, reject_reason, count(*) AS n FROM quarantine_transactions GROUP BY ALL
    UNION ALL SELECT source_dataset, reject_reason, count(*) FROM quarantine_outlets GROUP BY ALL
    UNION ALL SELECT source_dataset, reject_reason, count(*)
        FROM quarantine_coordinates GROUP BY ALL
    UNION ALL SELECT source_dataset, reject_reason, count(*)
        FROM quarantine_seasonality GROUP BY ALL
)
SELECT source_dataset, reject_reason, coalesce(n, 0) AS failed_rows, raw_rows, clean_rows
FROM (SELECT *, unnest(reasons) AS reject_reason FROM datasets)
LEFT JOIN failures USING (source_dataset, reject_reason)
