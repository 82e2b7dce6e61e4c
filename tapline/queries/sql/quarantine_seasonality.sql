SELECT *, 'invalid_seasonality_index' AS reject_reason, 'seasonality' AS source_dataset
FROM distributor_seasonality
WHERE coalesce(seasonality_index, '')
      NOT IN ('Highly Favorable', 'Favorable', 'Moderate', 'Un-Favorable', 'Unfavorable')
