SELECT attribute, raw_value, clean_value, count(*) AS n_outlets
FROM (
    SELECT unnest(['outlet_size', 'cooler_count', 'outlet_type']) AS attribute,
           unnest([m.outlet_size, m.cooler_count, m.outlet_type]) AS raw_value,
           unnest([o.outlet_size, o.cooler_count::VARCHAR, o.outlet_type]) AS clean_value
    FROM outlet_master m JOIN silver_outlets o USING (outlet_id)
)
WHERE raw_value IS DISTINCT FROM clean_value
GROUP BY ALL
