WITH known AS (
  SELECT value, try_cast(longitude AS DOUBLE) AS lon, try_cast(latitude AS DOUBLE) AS lat
  FROM cities JOIN (
    SELECT city_id, avg(temperature) AS value FROM measurements
    WHERE dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10' GROUP BY city_id
  ) USING (city_id)
  WHERE value IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
), cells AS (
  SELECT -177.5 + 5 * x.i AS longitude, -87.5 + 5 * y.i AS latitude FROM range(72) x(i), range(36) y(i)
), apart AS (
  SELECT longitude::DOUBLE AS longitude, latitude::DOUBLE AS latitude, value,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS km
  FROM cells, known
)
SELECT longitude, latitude,
       coalesce(avg(value) FILTER (km = 0), sum(value / (km * km)) FILTER (km > 0) / sum(1 / (km * km)) FILTER (km > 0)) AS temperature,
       min(km) AS nearest_km
FROM apart GROUP BY longitude, latitude
