SELECT outlet_size, count(*) AS n_outlets, q1, median, q3,
       least(q1, min(value) FILTER (value >= q1 - 1.5e0 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + 1.5e0 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (value < q1 - 1.5e0 * (q3 - q1) OR value > q3 + 1.5e0 * (q3 - q1))
           AS n_outliers
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER alike AS q1,
           quantile_cont(value, 0.5) OVER alike AS median,
           quantile_cont(value, 0.75) OVER alike AS q3
    FROM (SELECT outlet_size, cooler_count::DOUBLE AS value FROM silver_outlets)
    WINDOW alike AS (PARTITION BY outlet_size)
)
GROUP BY outlet_size, q1, median, q3
