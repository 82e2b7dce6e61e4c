SELECT s.latitude, s.longitude,
       count(*) FILTER (regexp_matches(amenity, 'school|college|university')) AS poi_schools,
       count(*) FILTER (regexp_matches(amenity, 'hospital|clinic|pharmacy')) AS poi_hospitals,
       count(*) FILTER (highway = 'bus_stop') AS poi_bus_stops,
       count(*) FILTER (amenity = 'fuel') AS poi_fuel,
       count(*) FILTER (contains(amenity, 'place_of_worship')) AS poi_worship,
       count(*) FILTER (regexp_matches(shop, 'supermarket|convenience|marketplace')) AS poi_markets,
       count(*) FILTER (regexp_matches(tourism, 'hotel|guest_house|attraction')) AS poi_tourism
FROM (SELECT DISTINCT latitude, longitude FROM silver_coordinates) s
LEFT JOIN (
    SELECT latitude, longitude, tags['amenity'] AS amenity, tags['highway'] AS highway,
           tags['shop'] AS shop, tags['tourism'] AS tourism
    FROM poi_nodes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
) p
  ON p.latitude BETWEEN s.latitude - 0.005e0 AND s.latitude + 0.005e0
 AND 2 * 6371000 * asin(sqrt(least(1,
         sin(radians(p.latitude - s.latitude) / 2) ^ 2
         + cos(radians(s.latitude)) * cos(radians(p.latitude))
           * sin(radians(p.longitude - s.longitude) / 2) ^ 2))) <= 500
GROUP BY s.latitude, s.longitude
