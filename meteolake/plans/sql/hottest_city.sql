SELECT m.city_id, ci.city_name, CAST(max(m.temp_max) AS DECIMAL(10,2)) AS max_temperature
FROM measurements m JOIN cities ci ON m.city_id = ci.city_id
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
GROUP BY m.city_id, ci.city_name
ORDER BY max_temperature DESC NULLS LAST, m.city_id
LIMIT 1
