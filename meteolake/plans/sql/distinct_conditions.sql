SELECT DISTINCT c.weather_main
FROM measurements m JOIN conditions c ON m.weather_id = c.weather_id
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
