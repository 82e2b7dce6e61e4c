SELECT *, 'coordinates' AS source_dataset
FROM (
    SELECT *, 'null_mandatory_field' AS reject_reason FROM raw_locations
    WHERE outlet_id IS NULL OR latitude IS NULL OR longitude IS NULL
    UNION ALL
    SELECT *, 'latitude_outside_sri_lanka' FROM raw_locations
    WHERE latitude < 5.9e0 OR latitude > 9.9e0
    UNION ALL
    SELECT *, 'longitude_outside_sri_lanka' FROM raw_locations
    WHERE longitude < 79.5e0 OR longitude > 82e0
)
