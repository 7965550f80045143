WITH f AS (
  SELECT city_id, measurement_id, dt, temperature, date_trunc('hour', dt) AS hour_start
  FROM measurements WHERE city_id IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL
), last_in_hour AS (
  SELECT city_id, hour_start, arg_max(temperature, (dt, measurement_id)) AS t FROM f GROUP BY city_id, hour_start
), span AS (
  SELECT city_id, min(hour_start) AS a, max(hour_start) AS b FROM f GROUP BY city_id
), grid AS (
  SELECT city_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM span
)
SELECT g.city_id, g.hour_start,
       last_value(l.t IGNORE NULLS) OVER (PARTITION BY g.city_id ORDER BY g.hour_start ROWS UNBOUNDED PRECEDING) AS temperature,
       l.t IS NOT NULL AS observed
FROM grid g LEFT JOIN last_in_hour l ON g.city_id = l.city_id AND g.hour_start = l.hour_start
