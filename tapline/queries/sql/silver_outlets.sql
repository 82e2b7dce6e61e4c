SELECT outlet_id, sizes.tidy AS outlet_size, coalesce(coolers, 0) AS cooler_count,
       types.proper_type AS outlet_type
FROM (SELECT * FROM outlet_master QUALIFY count(*) OVER (PARTITION BY outlet_id) = 1) m
JOIN tidy_labels sizes ON sizes.raw = m.outlet_size
JOIN tidy_labels types ON types.raw = m.outlet_type
LEFT JOIN cooler_numbers c ON c.raw = m.cooler_count
WHERE regexp_matches(outlet_id, '^OUT_[0-9]{5}')
