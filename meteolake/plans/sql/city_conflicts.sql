WITH t AS (
  SELECT city_id, city_name, longitude, latitude, count(*) AS readings, min(measurement_id) AS first_measurement_id
  FROM raw_readings WHERE city_id IS NOT NULL
  GROUP BY city_id, city_name, longitude, latitude
), first AS (
  SELECT city_id, arg_min(struct_pack(city_name, longitude, latitude), first_measurement_id) AS f FROM t GROUP BY city_id
), kept AS (
  SELECT first.city_id,
         CASE WHEN c.city_id IS NOT NULL THEN c.city_name ELSE first.f.city_name END AS k_name,
         CASE WHEN c.city_id IS NOT NULL THEN c.longitude ELSE first.f.longitude END AS k_lon,
         CASE WHEN c.city_id IS NOT NULL THEN c.latitude ELSE first.f.latitude END AS k_lat
  FROM first LEFT JOIN cities c ON c.city_id = first.city_id
)
SELECT t.city_id, t.city_name, t.longitude, t.latitude, t.readings, t.first_measurement_id
FROM t JOIN kept k ON t.city_id = k.city_id
WHERE NOT (t.city_name IS NOT DISTINCT FROM k.k_name AND t.longitude IS NOT DISTINCT FROM k.k_lon AND t.latitude IS NOT DISTINCT FROM k.k_lat)
