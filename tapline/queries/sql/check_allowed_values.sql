SELECT * FROM silver_outlets WHERE outlet_size NOT IN ('Small', 'Medium', 'Large', 'Extra Large')
