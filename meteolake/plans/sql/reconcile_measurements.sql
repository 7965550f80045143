WITH b AS (
  SELECT CAST(CASE WHEN r.measurement_id IS NULL THEN m.dt ELSE r.dt END AS DATE) AS day,
         r.measurement_id IS NOT NULL AS reading, m.measurement_id IS NOT NULL AS fact,
         r.city_id IS NOT DISTINCT FROM m.city_id AND r.weather_id IS NOT DISTINCT FROM m.weather_id AND r.temperature
           IS NOT DISTINCT FROM m.temperature AND r.temp_min IS NOT DISTINCT FROM m.temp_min AND r.temp_max IS NOT
           DISTINCT FROM m.temp_max AND r.wind_speed IS NOT DISTINCT FROM m.wind_speed AND r.dt IS NOT DISTINCT FROM m.dt
           AND r.sys_country IS NOT DISTINCT FROM m.sys_country AND r.sys_sunrise IS NOT DISTINCT FROM m.sys_sunrise AND
           r.sys_sunset IS NOT DISTINCT FROM m.sys_sunset AND r.timezone IS NOT DISTINCT FROM m.timezone AS same
  FROM raw_readings r FULL JOIN measurements m ON r.measurement_id = m.measurement_id
)
SELECT day, count(*) FILTER (reading) AS readings, count(*) FILTER (reading AND fact AND same) AS equal_facts,
       count(*) FILTER (reading AND fact AND NOT same) AS altered_facts,
       count(*) FILTER (reading AND NOT fact) AS missing_facts, count(*) FILTER (NOT reading) AS stray_facts
FROM b GROUP BY day
