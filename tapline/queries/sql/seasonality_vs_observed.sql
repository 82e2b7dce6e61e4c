SELECT *, total_liters / avg(total_liters) OVER (PARTITION BY distributor_id, year)
    AS observed_index,
       (SELECT max(seasonality_score) FROM silver_seasonality s
        WHERE s.distributor_id = t.distributor_id AND s.year = t.year AND s.month = t.month
       ) AS declared_score
FROM (
    SELECT distributor_id, year, month, sum(volume_liters) AS total_liters
    FROM silver_transactions GROUP BY ALL
) t
