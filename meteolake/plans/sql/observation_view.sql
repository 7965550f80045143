SELECT m.measurement_id, m.dt, m.city_id, ci.city_name, m.weather_id, c.weather_main, c.weather_description,
       m.temperature, m.temp_min, m.temp_max, m.wind_speed
FROM measurements m
JOIN cities ci ON m.city_id = ci.city_id
JOIN conditions c ON m.weather_id = c.weather_id
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
