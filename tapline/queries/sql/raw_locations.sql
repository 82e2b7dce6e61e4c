-- The raw coordinates with null for NaN, found as in raw_rows.sql.
SELECT outlet_id,
       nullif(latitude::VARCHAR, 'nan')::DOUBLE AS latitude,
       nullif(longitude::VARCHAR, 'nan')::DOUBLE AS longitude
FROM outlet_coordinates
