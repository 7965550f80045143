SELECT city_id, city_name, longitude, latitude FROM (
  SELECT city_id, city_name, longitude, latitude,
         row_number() OVER (PARTITION BY city_id ORDER BY measurement_id) AS rn
  FROM raw_readings r
  WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = r.city_id)
) WHERE rn = 1
