WITH o AS (
  SELECT city_id, dt, min(measurement_id) AS measurement_id, arg_min(temperature, measurement_id) AS temperature
  FROM raw_readings WHERE city_id IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL GROUP BY city_id, dt
), n AS (
  SELECT *, lag(temperature) OVER w AS previous_temperature, lead(temperature) OVER w AS next_temperature,
         dt - lag(dt) OVER w AS since, lead(dt) OVER w - dt AS until
  FROM o WINDOW w AS (PARTITION BY city_id ORDER BY dt)
)
SELECT measurement_id, city_id, dt, temperature, previous_temperature, next_temperature FROM n
WHERE since <= INTERVAL 3 HOUR AND until <= INTERVAL 3 HOUR
  AND (least(round(temperature - previous_temperature, 2), round(temperature - next_temperature, 2)) > 8
    OR greatest(round(temperature - previous_temperature, 2), round(temperature - next_temperature, 2)) < -8)
