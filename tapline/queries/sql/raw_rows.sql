-- The raw sales with null for NaN. NaN is looked for as text: Parquet statistics leave it out,
-- from which DuckDB would conclude that isnan() is never true.
SELECT outlet_id, year, month, distributor_id, sku_id,
       nullif(volume_liters::VARCHAR, 'nan')::DOUBLE AS volume_liters,
       nullif(total_bill_value::VARCHAR, 'nan')::DOUBLE AS total_bill_value,
       received_at
FROM transaction_history
