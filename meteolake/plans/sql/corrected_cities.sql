WITH names AS (
  SELECT city_id, city_name, count(*) AS n, min(measurement_id) AS f FROM raw_readings WHERE city_name IS NOT NULL GROUP BY ALL
), places AS (
  SELECT city_id, longitude, latitude, count(*) AS n, min(measurement_id) AS f FROM raw_readings
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL
), name AS (SELECT DISTINCT ON (city_id) * FROM names ORDER BY city_id, n DESC, f),
place AS (SELECT DISTINCT ON (city_id) * FROM places ORDER BY city_id, n DESC, f),
kept AS (
  SELECT c.*, name.city_name AS new_name, place.longitude AS new_lon, place.latitude AS new_lat,
         name.city_id IS NULL OR coalesce((SELECT max(n) FROM names x WHERE x.city_id = c.city_id AND x.city_name = c.city_name) = name.n, false) AS keep_name,
         place.city_id IS NULL OR coalesce((SELECT max(n) FROM places x WHERE x.city_id = c.city_id AND x.longitude = c.longitude AND x.latitude = c.latitude) = place.n, false) AS keep_place
  FROM cities c LEFT JOIN name ON name.city_id = c.city_id LEFT JOIN place ON place.city_id = c.city_id
)
SELECT city_id, CASE WHEN keep_name THEN city_name ELSE new_name END AS city_name,
       CASE WHEN keep_place THEN longitude ELSE new_lon END AS longitude,
       CASE WHEN keep_place THEN latitude ELSE new_lat END AS latitude,
       NOT keep_name OR NOT keep_place AS changed
FROM kept
