WITH s AS (
  SELECT m.city_id, ci.city_name,
         sum(CAST(round(m.temperature * 100) AS BIGINT)) AS s, count(m.temperature) AS n
  FROM measurements m JOIN cities ci ON m.city_id = ci.city_id
  WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
  GROUP BY m.city_id, ci.city_name
)
SELECT city_id, city_name,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_temperature
FROM s
