-- Every typed-in size and type with its stripped, title-cased and respelt forms.
SELECT raw, tidy,
       CASE WHEN tidy IN ('Grocry', 'Groc') THEN 'Grocery'
            WHEN tidy IN ('Smmt', 'Supermarkt', 'Super Market') THEN 'Supermarket'
            WHEN tidy IN ('Bakry', 'Bakrey') THEN 'Bakery'
            WHEN tidy = 'Kade' THEN 'Kiosk'
            WHEN tidy IN ('Eatry', 'Eat') THEN 'Eatery'
            ELSE tidy END AS proper_type
FROM (
    SELECT raw, coalesce(array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(raw, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
            '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS tidy
    FROM (
        SELECT unnest([outlet_size, outlet_type]) AS raw FROM outlet_master
        UNION
        SELECT unnest([outlet_size, outlet_type]) FROM outlet_corrections
    )
    WHERE raw IS NOT NULL
)
