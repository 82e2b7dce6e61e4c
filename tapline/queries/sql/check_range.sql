SELECT * FROM raw_rows WHERE volume_liters < 0.001e0 OR volume_liters > 99999
