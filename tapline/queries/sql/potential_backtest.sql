WITH known AS (
    SELECT *, CASE year WHEN 2022 THEN 0.1e0 WHEN 2023 THEN 0.35e0 WHEN 2024 THEN 0.55e0
                        ELSE 0.2e0 END AS weight
    FROM silver_transactions WHERE year <= 2024
), history AS (
    SELECT outlet_id, avg(volume_liters) AS mean, max(volume_liters) AS peak,
           stddev_samp(volume_liters) AS spread, quantile_cont(volume_liters, 0.9) AS p90,
           least(count(DISTINCT month) / 24, 0.8e0) AS trust,
           sum(volume_liters * weight) FILTER (month = 1) / sum(weight) FILTER (month = 1) AS usual,
           max(volume_liters) FILTER (month = 1) AS best,
           avg(volume_liters) FILTER (sku_id = 'SKU_06') AS focus
    FROM known GROUP BY outlet_id
), suppliers AS (
    SELECT outlet_id, distributor_id FROM known GROUP BY outlet_id, distributor_id
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY count(*) DESC, distributor_id) = 1
), scores AS (
    SELECT distributor_id, first(seasonality_score ORDER BY year DESC, seasonality_score DESC)
        AS score
    FROM silver_seasonality WHERE month = 1 AND year <= 2024 GROUP BY ALL
), reorders AS (
    SELECT outlet_id, count(*) / count(DISTINCT (year, month)) AS per_month
    FROM transaction_history WHERE year <= 2024 AND month IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, coalesce(focus, min(focus) OVER peers) - median(focus) OVER peers AS gap
    FROM history JOIN silver_outlets USING (outlet_id)
        LEFT JOIN silver_coordinates USING (outlet_id)
    WINDOW peers AS (PARTITION BY outlet_type, outlet_size)
), own AS (
    SELECT outlet_id, outlet_type, gaps.outlet_size, trust,
           coalesce(0.6e0 * usual + 0.4e0 * p90, p90) AS level,
           floor(1e4 * greatest(mean,
               if(best > level, 0.85e0 * best + 0.15e0 * level, level)
               * (1 + 0.2e0 * ln(least(greatest(peak / (mean + 1e-6), 1.001e0), 4)))
               * (1 + 0.08e0 * least(coalesce(spread / (mean + 1e-6), 0.5e0), 2.5e0))
               * least(1.25e0, 1 + 0.1e0 * greatest(0, -coalesce(gap, 0)) / (mean + 1e-6))
               * (1 + 0.05e0 * least(per_month - 1, 3))
               * coalesce(score, 1) * size_mult * cooler_mult
               * (SELECT coalesce(1 + 0.02e0 * avg(holiday_count), 1)
                  FROM silver_holidays WHERE month = 1 AND year <= 2024)
           ) + 0.500001e0) / 1e4 AS estimate
    FROM gaps
    JOIN reorders USING (outlet_id)
    JOIN capacity_multipliers USING (outlet_id)
    JOIN suppliers USING (outlet_id)
    LEFT JOIN scores USING (distributor_id)
), lifted AS (
    SELECT DISTINCT outlet_id, outlet_type, outlet_size,
           median(estimate) OVER (PARTITION BY outlet_type, outlet_size) AS middle,
           if(estimate < middle,
              floor(1e4 * (trust * estimate + (1 - trust) * middle) + 0.500001e0) / 1e4,
              estimate) AS potential
    FROM own
), actuals AS (
    SELECT outlet_id, sum(if(year = 2025 AND month = 1, volume_liters, 0)) AS actual
    FROM silver_transactions GROUP BY ALL
)
SELECT outlet_type, outlet_size, count(*) AS n_outlets, avg(potential) AS mean_potential,
       avg(actual) AS mean_actual, avg(abs(actual - potential)) AS mean_abs_error,
       count(*) FILTER (actual - potential > 1e-4) AS n_exceeded
FROM lifted JOIN actuals USING (outlet_id)
GROUP BY ALL
