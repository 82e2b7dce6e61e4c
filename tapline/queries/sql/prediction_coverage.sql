SELECT outlet_id,
       CASE WHEN NOT EXISTS (FROM outlet_master m WHERE m.outlet_id = ids.outlet_id)
                THEN 'not_in_master'
            WHEN NOT EXISTS (FROM silver_outlets o WHERE o.outlet_id = ids.outlet_id)
                THEN 'rejected_in_master'
            WHEN n IS NULL THEN 'no_valid_lines'
            ELSE 'predicted' END AS status,
       coalesce(n, 0) AS valid_lines, coalesce(liters, 0) AS valid_liters
FROM (SELECT outlet_id FROM outlet_master UNION SELECT outlet_id FROM valid_lines) ids
LEFT JOIN (
    SELECT outlet_id, count(*) AS n, sum(volume_liters) AS liters FROM valid_lines GROUP BY ALL
) USING (outlet_id)
WHERE outlet_id IS NOT NULL
