WITH d AS (
  SELECT m.city_id, CAST(m.dt + to_seconds(m.timezone) AS DATE) AS day,
         max(m.temp_max) - min(m.temp_min) AS daily_variation
  FROM measurements m
  WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10' AND m.timezone IS NOT NULL AND m.dt BETWEEN m.sys_sunrise AND m.sys_sunset
  GROUP BY 1, 2
)
SELECT d.city_id, ci.city_name, d.daily_variation
FROM d JOIN cities ci ON d.city_id = ci.city_id
ORDER BY d.daily_variation DESC NULLS LAST, d.city_id, d.day
LIMIT 1
