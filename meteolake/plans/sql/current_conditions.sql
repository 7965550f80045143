SELECT city_id, measurement_id, dt, city_name, weather_main, temperature, wind_speed, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY dt DESC, measurement_id DESC) AS rn
  FROM raw_readings WHERE city_id IS NOT NULL AND dt IS NOT NULL
) WHERE rn = 1
