SELECT outlet_id,
       if(jan_max_vol > level, 0.85e0 * jan_max_vol + 0.15e0 * level, level) AS base_demand,
       1 + 0.2e0 * ln(least(greatest(ceiling_ratio, 1.001e0), 4)) AS uncap_mult,
       1 + 0.08e0 * least(coalesce(cv, 0.5e0), 2.5e0) AS cv_mult,
       least(1.25e0, 1 + 0.1e0 * greatest(0, -coalesce(sku06_peer_gap,
           0)) / (mean_monthly_vol + 1e-6))
           AS sku_mult,
       1 + 0.05e0 * least(avg_monthly_reorders - 1, 3) AS reorder_mult
FROM (
    SELECT *, coalesce(0.6e0 * jan_weighted_mean + 0.4e0 * p90_vol, p90_vol) AS level
    FROM outlet_features
    JOIN focus_sku_peer_gap USING (outlet_id)
    JOIN avg_monthly_reorders USING (outlet_id)
    LEFT JOIN january_features USING (outlet_id)
)
