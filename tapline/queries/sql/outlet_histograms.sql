WITH measured(measure, bins, value) AS (
    SELECT 'cooler_count', 10, cooler_count::DOUBLE FROM silver_outlets
    UNION ALL SELECT 'ceiling_ratio', 60, least(ceiling_ratio, 5) FROM demand_censoring_stats
    UNION ALL SELECT 'n_months', 30, n_months FROM demand_censoring_stats
), spans AS (
    SELECT measure, bins,
           min(value) - if(min(value) = max(value), 0.5e0, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5e0, 0) AS high
    FROM measured GROUP BY ALL
), counts AS (
    SELECT measure, least(floor((value - low) * bins / (high - low)) + 1, bins) AS bin, count(*)
        AS n
    FROM measured JOIN spans USING (measure, bins) GROUP BY ALL
)
SELECT measure, bin::INTEGER AS bin, low + (high - low) * (bin - 1) / bins AS lo,
       low + (high - low) * bin / bins AS hi, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM spans)
LEFT JOIN counts USING (measure, bin)
