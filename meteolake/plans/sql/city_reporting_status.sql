WITH r AS (
  SELECT city_id, count(*) AS readings, min(dt) AS first_dt, max(dt) AS last_dt
  FROM raw_readings WHERE city_id IS NOT NULL GROUP BY city_id
), b AS (
  SELECT coalesce(r.city_id, c.city_id) AS city_id, r.readings, r.first_dt, r.last_dt, c.city_id IS NULL AS unlisted
  FROM r FULL JOIN cities c ON r.city_id = c.city_id
)
SELECT city_id, coalesce(readings, 0) AS readings, first_dt, last_dt,
       CASE WHEN last_dt IS NULL THEN 'never_reported'
            WHEN last_dt + INTERVAL 7 DAY < max(last_dt) OVER () THEN 'silent'
            ELSE 'active' END AS status,
       unlisted
FROM b
