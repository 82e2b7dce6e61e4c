-- Every typed-in cooler count that reads as a number.
SELECT raw, try_cast(trunc(try_cast(trim(raw) AS DOUBLE)) AS INTEGER) AS coolers
FROM (SELECT cooler_count AS raw FROM outlet_master UNION SELECT cooler_count
    FROM outlet_corrections)
WHERE regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
