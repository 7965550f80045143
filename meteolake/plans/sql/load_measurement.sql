SELECT measurement_id, city_id, weather_id, temperature, temp_min, temp_max, wind_speed, dt,
       sys_country, sys_sunrise, sys_sunset, timezone
FROM raw_readings r
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.measurement_id = r.measurement_id)
