SELECT 'potential_summary' AS table_name, count(*) AS row_count FROM potential_summary
UNION ALL SELECT 'potential_histograms', count(*) FROM potential_histograms
UNION ALL SELECT 'peer_uplift_effect', count(*) FROM peer_uplift_effect
UNION ALL SELECT 'potential_vs_history', count(*) FROM potential_vs_history
UNION ALL SELECT 'potential_box_by_type', count(*) FROM potential_box_by_type
UNION ALL SELECT 'potential_geo', count(*) FROM potential_geo
