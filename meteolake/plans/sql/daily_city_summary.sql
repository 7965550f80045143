SELECT city_id, CAST(dt AS DATE) AS day, count(*) AS readings, min(temp_min) AS min_temp, max(temp_max) AS max_temp,
       avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind
FROM measurements
WHERE city_id IS NOT NULL AND dt IS NOT NULL
GROUP BY city_id, CAST(dt AS DATE)
