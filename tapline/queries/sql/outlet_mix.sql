SELECT attribute, label, count(*) AS n_outlets,
       100e0 * n_outlets / (SELECT count(*) FROM silver_outlets) AS share_pct,
       (row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, label))::INTEGER
           AS position
FROM (
    SELECT 'outlet_type' AS attribute, outlet_type AS label FROM silver_outlets
    UNION ALL SELECT 'outlet_size', outlet_size FROM silver_outlets
)
GROUP BY attribute, label
