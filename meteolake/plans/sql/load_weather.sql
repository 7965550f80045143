SELECT weather_id, weather_main, weather_description FROM (
  SELECT weather_id, weather_main, weather_description,
         row_number() OVER (PARTITION BY weather_id ORDER BY measurement_id) AS rn
  FROM raw_readings r
  WHERE weather_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conditions c WHERE c.weather_id = r.weather_id)
) WHERE rn = 1
