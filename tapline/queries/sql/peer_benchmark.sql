SELECT DISTINCT outlet_id, outlet_type, outlet_size, potential AS potential_before_peer,
       median(potential) OVER (PARTITION BY outlet_type, outlet_size) AS peer_median,
       least(n_distinct_months / 24, 0.8e0) AS own_weight,
       CASE WHEN potential < peer_median
            THEN floor(1e4 * (own_weight * potential + (1 - own_weight) * peer_median) + 0.500001e0)
                 / 1e4
            ELSE potential END AS maximum_monthly_liters
FROM estimate_potential
JOIN outlet_features USING (outlet_id)
JOIN silver_outlets USING (outlet_id)
LEFT JOIN silver_coordinates USING (outlet_id)
