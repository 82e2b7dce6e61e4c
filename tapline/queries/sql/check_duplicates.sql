SELECT * FROM raw_rows
QUALIFY count(*) OVER (PARTITION BY outlet_id, year, month, distributor_id, sku_id) > 1
