WITH r AS (
  SELECT measurement_id, city_id, dt,
         max(dt) OVER (PARTITION BY city_id ORDER BY measurement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM raw_readings
  WHERE city_id IS NOT NULL AND dt IS NOT NULL
)
SELECT measurement_id, city_id, dt, CAST(epoch(prior) - epoch(dt) AS BIGINT) AS behind_seconds
FROM r WHERE prior > dt
