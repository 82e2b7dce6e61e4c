WITH RECURSIVE sites AS (
    SELECT * FROM main_sites SEMI JOIN silver_outlets USING (outlet_id)
), links AS MATERIALIZED (
    SELECT a.outlet_id AS here, b.outlet_id AS there
    FROM sites a
    JOIN sites b
      ON b.latitude BETWEEN a.latitude - 0.001e0 AND a.latitude + 0.001e0
     AND 2 * 6371000 * asin(sqrt(least(1,
             sin(radians(b.latitude - a.latitude) / 2) ^ 2
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 100
), reached(origin, outlet_id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = outlet_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT outlet_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
