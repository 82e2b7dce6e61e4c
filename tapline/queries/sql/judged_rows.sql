-- Every raw sales row with the list of the row rules that it breaks.
SELECT *, list_filter([
    CASE WHEN outlet_id IS NULL OR year IS NULL OR month IS NULL OR distributor_id IS NULL
           OR sku_id IS NULL OR volume_liters IS NULL OR total_bill_value IS NULL
         THEN 'null_mandatory_field' END,
    CASE WHEN copy > 1 THEN 'exact_copy_duplicate' END,
    CASE WHEN volume_liters < 0.001e0 OR volume_liters > 99999 THEN 'non_positive_volume' END,
    CASE WHEN total_bill_value < 0.001e0 OR total_bill_value > 9999999
         THEN 'non_positive_bill_value' END,
    CASE WHEN year < 2020 OR year > 2025 THEN 'year_out_of_range' END,
    CASE WHEN month < 1 OR month > 12 THEN 'month_out_of_range' END,
    CASE WHEN NOT regexp_matches(coalesce(outlet_id, ''), '^OUT_[0-9]{5}')
         THEN 'bad_outlet_id_format' END,
    CASE WHEN NOT regexp_matches(coalesce(distributor_id, ''), '^DIST_(W|C|NW|S)_0[0-9]')
         THEN 'bad_distributor_id_format' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY outlet_id, year, month, distributor_id, sku_id, volume_liters, total_bill_value
        ORDER BY received_at NULLS LAST
    ) AS copy
    FROM raw_rows
)
