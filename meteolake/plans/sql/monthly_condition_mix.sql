WITH g AS (
  SELECT m.city_id, CAST(date_trunc('month', m.dt) AS DATE) AS month, c.weather_main, count(*) AS readings
  FROM measurements m JOIN conditions c ON m.weather_id = c.weather_id
  WHERE m.city_id IS NOT NULL AND m.dt IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT city_id, month, weather_main, readings,
       readings / sum(readings) OVER (PARTITION BY city_id, month) AS share
FROM g
