SELECT distributor_id, month, seasonality_score
FROM silver_seasonality
QUALIFY row_number() OVER (
    PARTITION BY distributor_id, month ORDER BY year DESC NULLS LAST, seasonality_score DESC) = 1
