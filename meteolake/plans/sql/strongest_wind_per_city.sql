SELECT city_id, city_name, measurement_id, max_wind_speed FROM (
  SELECT m.city_id, ci.city_name, m.measurement_id, CAST(m.wind_speed AS DECIMAL(10,2)) AS max_wind_speed,
         row_number() OVER (PARTITION BY m.city_id ORDER BY CAST(m.wind_speed AS DECIMAL(10,2)) DESC NULLS LAST, m.measurement_id) AS rn
  FROM measurements m JOIN cities ci ON m.city_id = ci.city_id
  WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10'
) WHERE rn = 1
