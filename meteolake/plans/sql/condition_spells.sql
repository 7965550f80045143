WITH f AS (
  SELECT m.city_id, m.measurement_id, m.dt, c.weather_main,
         lag(c.weather_main) OVER w AS prev_main,
         row_number() OVER w AS pos
  FROM measurements m JOIN conditions c ON m.weather_id = c.weather_id
  WHERE m.city_id IS NOT NULL AND m.dt IS NOT NULL
  WINDOW w AS (PARTITION BY m.city_id ORDER BY m.dt, m.measurement_id)
), s AS (
  SELECT *, sum(CASE WHEN pos = 1 OR weather_main IS DISTINCT FROM prev_main THEN 1 ELSE 0 END)
              OVER (PARTITION BY city_id ORDER BY dt, measurement_id ROWS UNBOUNDED PRECEDING) AS spell
  FROM f
)
SELECT city_id, arg_min(measurement_id, pos) AS first_measurement_id, any_value(weather_main) AS weather_main,
       min(dt) AS spell_start, max(dt) AS spell_end, count(*) AS readings
FROM s GROUP BY city_id, spell
