SELECT m.measurement_id, m.city_id, ci.city_name, CAST(m.wind_speed AS DECIMAL(10,2)) AS max_wind_speed
FROM measurements m JOIN cities ci ON m.city_id = ci.city_id
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
ORDER BY max_wind_speed DESC NULLS LAST, m.measurement_id
LIMIT 1
