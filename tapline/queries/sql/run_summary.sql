SELECT (SELECT count(*) FROM transaction_history) AS raw_lines,
       (SELECT count(*) FROM rejected_lines_with_reasons) AS quarantined_lines,
       (SELECT count(*)
           FROM valid_lines ANTI JOIN silver_outlets USING (outlet_id)) AS orphan_lines,
       (SELECT count(*) FROM silver_transactions) AS clean_lines,
       (SELECT count(*) FROM silver_outlets) AS clean_outlets,
       (SELECT count(*) FROM silver_coordinates) AS clean_locations,
       (SELECT count(*) FROM silver_seasonality) AS clean_seasonality_rows,
       (SELECT count(*) FROM gold_feature_store) AS gold_rows,
       (SELECT count(*) FROM january_features) AS january_outlets,
       n_outlets AS outlets_predicted, median_potential, max_potential
FROM potential_summary
