SELECT DISTINCT outlet_id, year, month, distributor_id, sku_id, volume_liters, total_bill_value
FROM raw_rows
WHERE volume_liters BETWEEN 0.001e0 AND 99999
  AND total_bill_value BETWEEN 0.001e0 AND 9999999
  AND year BETWEEN 2020 AND 2025
  AND month BETWEEN 1 AND 12
  AND regexp_matches(outlet_id, '^OUT_[0-9]{5}')
  AND regexp_matches(distributor_id, '^DIST_(W|C|NW|S)_0[0-9]')
  AND sku_id IS NOT NULL
