SELECT *, 'transactions' AS source_dataset
FROM (
    SELECT * EXCLUDE (reasons), unnest(reasons) AS reject_reason FROM rejected_lines_with_reasons
    UNION ALL
    SELECT *, 'outlet_id_not_in_master' FROM valid_lines ANTI JOIN silver_outlets USING (outlet_id)
    UNION ALL
    SELECT *, 'distributor_not_in_seasonality'
    FROM silver_transactions ANTI JOIN silver_seasonality USING (distributor_id)
)
