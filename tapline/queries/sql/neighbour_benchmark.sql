WITH sites AS (SELECT * FROM main_sites JOIN outlet_totals USING (outlet_id))
SELECT a.outlet_id, a.total_liters, count(*) FILTER (b.outlet_id <> a.outlet_id) AS n_neighbours,
       avg(b.total_liters) FILTER (b.outlet_id <> a.outlet_id) AS neighbour_mean_liters,
       a.total_liters / neighbour_mean_liters AS volume_ratio
FROM sites a
JOIN sites b
  ON b.latitude BETWEEN a.latitude - 0.005e0 AND a.latitude + 0.005e0
 AND 2 * 6371000 * asin(sqrt(least(1,
         sin(radians(b.latitude - a.latitude) / 2) ^ 2
         + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 500
GROUP BY a.outlet_id, a.total_liters
