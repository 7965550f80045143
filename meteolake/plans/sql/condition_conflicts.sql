WITH t AS (
  SELECT weather_id, weather_main, weather_description, count(*) AS readings, min(measurement_id) AS first_measurement_id
  FROM raw_readings WHERE weather_id IS NOT NULL
  GROUP BY weather_id, weather_main, weather_description
), first AS (
  SELECT weather_id, arg_min(struct_pack(weather_main, weather_description), first_measurement_id) AS f FROM t GROUP BY weather_id
), kept AS (
  SELECT first.weather_id,
         CASE WHEN c.weather_id IS NOT NULL THEN c.weather_main ELSE first.f.weather_main END AS k_main,
         CASE WHEN c.weather_id IS NOT NULL THEN c.weather_description ELSE first.f.weather_description END AS k_desc
  FROM first LEFT JOIN conditions c ON c.weather_id = first.weather_id
)
SELECT t.weather_id, t.weather_main, t.weather_description, t.readings, t.first_measurement_id
FROM t JOIN kept k ON t.weather_id = k.weather_id
WHERE NOT (t.weather_main IS NOT DISTINCT FROM k.k_main AND t.weather_description IS NOT DISTINCT FROM k.k_desc)
