SELECT *, ln(1 + coalesce(total_liters, 0)) AS log_volume,
       CASE outlet_size WHEN 'Small' THEN 10 WHEN 'Medium' THEN 30 WHEN 'Large' THEN 80
                        ELSE 20 END AS size_code,
       CASE outlet_type WHEN 'Grocery' THEN 0 WHEN 'Hotel' THEN 1 WHEN 'Pharmacy' THEN 2
                        WHEN 'Kiosk' THEN 3 WHEN 'Eatery' THEN 4 ELSE 5 END AS type_code
FROM silver_coordinates
LEFT JOIN silver_outlets USING (outlet_id)
LEFT JOIN outlet_totals USING (outlet_id)
