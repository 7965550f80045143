WITH f AS (
  SELECT m.* FROM measurements m JOIN cities ci ON m.city_id = ci.city_id WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
), stats AS (
  SELECT city_id, count(*) AS readings,
         sum(CAST(round(temperature * 100) AS BIGINT)) AS s, count(temperature) AS n,
         CAST(max(temp_max) AS DECIMAL(10,2)) AS max_temperature,
         CAST(max(wind_speed) AS DECIMAL(10,2)) AS max_wind_speed
  FROM f GROUP BY city_id
), freq AS (
  SELECT f.city_id, c.weather_main, count(*) AS frequency
  FROM f JOIN conditions c ON f.weather_id = c.weather_id
  GROUP BY f.city_id, c.weather_main
), top AS (
  SELECT city_id, weather_main, frequency FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY frequency DESC, weather_main ASC NULLS LAST) AS rn FROM freq
  ) WHERE rn = 1
)
SELECT s.city_id, ci.city_name, s.readings,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_temperature,
       s.max_temperature, s.max_wind_speed, t.weather_main AS top_condition, coalesce(t.frequency, 0) AS top_frequency
FROM stats s JOIN cities ci ON s.city_id = ci.city_id LEFT JOIN top t ON s.city_id = t.city_id
