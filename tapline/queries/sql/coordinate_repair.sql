SELECT *,
       CASE WHEN outlet_id IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN longitude BETWEEN 5.9e0 AND 9.9e0 AND latitude BETWEEN 79.5e0 AND 82e0
                THEN 'swapped'
            ELSE 'outside' END AS diagnosis,
       CASE WHEN diagnosis = 'swapped' THEN longitude END AS repaired_latitude,
       CASE WHEN diagnosis = 'swapped' THEN latitude END AS repaired_longitude
FROM (SELECT * FROM raw_locations EXCEPT ALL SELECT * FROM silver_coordinates)
