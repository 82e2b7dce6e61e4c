SELECT *
FROM valid_lines
ANTI JOIN silver_outlets USING (outlet_id)
SEMI JOIN outlet_master_upsert USING (outlet_id)
