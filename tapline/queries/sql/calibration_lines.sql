-- What the calibration of the multipliers regresses: each clean line's weight, target and terms.
SELECT 1 / count(*) OVER (PARTITION BY outlet_id) AS weight, ln(volume_liters) AS log_liters,
       outlet_size = 'Small' AS size_small, outlet_size = 'Large' AS size_large,
       outlet_size = 'Extra Large' AS size_extra_large,
       least(greatest(cooler_count, 0), 5) AS cooler,
       coalesce(declared_score = 0.8e0, false) AS season_unfavorable,
       coalesce(declared_score = 1.15e0, false) AS season_favorable,
       coalesce(declared_score = 1.3e0, false) AS season_highly_favorable,
       coalesce(holiday_count, 0) AS holiday
FROM silver_transactions
JOIN silver_outlets USING (outlet_id)
JOIN seasonality_vs_observed USING (distributor_id, year, month)
LEFT JOIN silver_holidays USING (year, month)
