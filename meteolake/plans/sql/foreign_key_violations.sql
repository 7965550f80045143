SELECT m.measurement_id, 'city_id' AS column_name, m.city_id AS missing_id
FROM measurements m
WHERE m.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = m.city_id)
UNION ALL
SELECT m.measurement_id, 'weather_id', m.weather_id
FROM measurements m
WHERE m.weather_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conditions c WHERE c.weather_id = m.weather_id)
