SELECT m.city_id, ci.city_name, c.weather_main, count(*) AS frequency
FROM measurements m
JOIN cities ci ON m.city_id = ci.city_id
JOIN conditions c ON m.weather_id = c.weather_id
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
GROUP BY m.city_id, ci.city_name, c.weather_main
ORDER BY frequency DESC, m.city_id, c.weather_main NULLS LAST
