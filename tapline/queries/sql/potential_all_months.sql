WITH history AS (
    SELECT outlet_id, month, sum(volume_liters * weight) / sum(weight) AS usual,
           max(volume_liters) AS best
    FROM weighted_lines GROUP BY ALL
), own AS (
    SELECT outlet_id, month, least(n_distinct_months / 24, 0.8e0) AS trust,
           coalesce(0.6e0 * usual + 0.4e0 * p90_vol, p90_vol) AS level,
           floor(1e4 * greatest(
               mean_monthly_vol,
               if(best > level, 0.85e0 * best + 0.15e0 * level, level)
                   * uncap_mult * cv_mult * sku_mult * reorder_mult * size_mult * cooler_mult
                   * coalesce(s.seasonality_score, 1) * coalesce(1 + 0.02e0 * mean_holiday_count, 1)
           ) + 0.500001e0) / 1e4 AS potential
    FROM (SELECT *, unnest(generate_series(1, 12))::INTEGER AS month FROM outlet_features)
    JOIN potential_factors USING (outlet_id)
    JOIN capacity_multipliers USING (outlet_id)
    JOIN outlet_seasonality USING (outlet_id)
    LEFT JOIN history USING (outlet_id, month)
    LEFT JOIN latest_season_scores s USING (distributor_id, month)
    LEFT JOIN holidays_by_month USING (month)
), compared AS (
    SELECT *, median(potential) OVER (PARTITION BY month, outlet_type, outlet_size) AS middle
    FROM own JOIN silver_outlets USING (outlet_id) LEFT JOIN silver_coordinates USING (outlet_id)
)
SELECT DISTINCT outlet_id, month AS target_month,
       if(potential < middle,
          floor(1e4 * (trust * potential + (1 - trust) * middle) + 0.500001e0) / 1e4,
          potential) AS maximum_monthly_liters
FROM compared
