SELECT outlet_id, mean_monthly_vol,
       floor(1e4 * greatest(
           mean_monthly_vol,
           base_demand * uncap_mult * cv_mult * sku_mult * reorder_mult * seasonality_score
               * size_mult * cooler_mult * (SELECT h.holiday_uplift FROM holiday_uplift h)
       ) + 0.500001e0) / 1e4 AS potential
FROM outlet_features
JOIN potential_factors USING (outlet_id)
JOIN outlet_seasonality USING (outlet_id)
JOIN capacity_multipliers USING (outlet_id)
