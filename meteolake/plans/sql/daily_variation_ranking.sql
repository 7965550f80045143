WITH d AS (
  SELECT m.city_id, CAST(m.dt AS DATE) AS day, max(m.temp_max) - min(m.temp_min) AS daily_variation
  FROM measurements m
  WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10' AND m.sys_sunrise IS NOT NULL AND m.sys_sunset IS NOT NULL AND CAST(m.dt AS TIME) BETWEEN CAST(m.sys_sunrise AS TIME) AND CAST(m.sys_sunset AS TIME)
  GROUP BY m.city_id, CAST(m.dt AS DATE)
)
SELECT d.city_id, ci.city_name, d.day, d.daily_variation,
       CAST(row_number() OVER (ORDER BY d.daily_variation DESC NULLS LAST, d.city_id, d.day) AS INTEGER) AS position
FROM d JOIN cities ci ON d.city_id = ci.city_id
