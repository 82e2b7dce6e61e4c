SELECT * FROM raw_rows WHERE outlet_id IS NULL OR NOT regexp_matches(outlet_id, '^OUT_[0-9]{5}')
