SELECT * FROM silver_coordinates
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
