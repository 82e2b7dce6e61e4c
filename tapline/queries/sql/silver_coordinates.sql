SELECT *
FROM raw_locations
WHERE outlet_id IS NOT NULL
  AND latitude BETWEEN 5.9e0 AND 9.9e0
  AND longitude BETWEEN 79.5e0 AND 82e0
