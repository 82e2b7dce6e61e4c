SELECT outlet_id, main.distributor_id, coalesce(seasonality_score, 1) AS seasonality_score
FROM (
    SELECT outlet_id, distributor_id
    FROM silver_transactions
    GROUP BY outlet_id, distributor_id
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY count(*) DESC, distributor_id) = 1
) main
LEFT JOIN latest_season_scores s ON s.distributor_id = main.distributor_id AND s.month = 1
