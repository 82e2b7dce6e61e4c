SELECT *, 'outlet_master' AS source_dataset
FROM (
    SELECT *, 'null_mandatory_field' AS reject_reason FROM outlet_master
    WHERE outlet_id IS NULL OR outlet_size IS NULL OR outlet_type IS NULL
    UNION ALL
    SELECT *, 'duplicate_outlet' FROM outlet_master
    QUALIFY count(*) OVER (PARTITION BY outlet_id) > 1
    UNION ALL
    SELECT *, 'bad_outlet_id_format' FROM outlet_master
    WHERE NOT regexp_matches(coalesce(outlet_id, ''), '^OUT_[0-9]{5}')
)
