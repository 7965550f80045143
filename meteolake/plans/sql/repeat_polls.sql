SELECT city_id, dt, count(*) AS readings, min(measurement_id) AS first_measurement_id, max(measurement_id) AS last_measurement_id
FROM raw_readings
WHERE city_id IS NOT NULL AND dt IS NOT NULL
GROUP BY city_id, dt
HAVING count(*) > 1
