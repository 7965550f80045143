SELECT r.city_id, count(*) AS backlog, min(r.dt) AS oldest_dt, max(r.dt) AS newest_dt
FROM raw_readings r
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.measurement_id = r.measurement_id)
GROUP BY r.city_id
