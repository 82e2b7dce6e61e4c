SELECT outlet_id, outlet_size, cooler_count,
       CASE outlet_size WHEN 'Small' THEN 0.8e0 WHEN 'Large' THEN 1.35e0
                        WHEN 'Extra Large' THEN 1.65e0 ELSE 1 END AS size_mult,
       1 + 0.06e0 * least(greatest(cooler_count, 0), 5) AS cooler_mult
FROM silver_outlets
