SELECT * FROM silver_outlets ANTI JOIN silver_coordinates USING (outlet_id)
