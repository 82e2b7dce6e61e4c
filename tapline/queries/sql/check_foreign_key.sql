SELECT * FROM raw_rows r ANTI JOIN outlet_master m ON r.outlet_id IS NOT DISTINCT FROM m.outlet_id
