SELECT * FROM valid_lines SEMI JOIN silver_outlets USING (outlet_id)
