SELECT m.measurement_id, m.city_id, m.dt
FROM measurements m
WHERE m.dt BETWEEN TIMESTAMP '2024-03-18 10:10:10' AND TIMESTAMP '2024-03-26 10:10:10' AND m.sys_sunrise IS NOT NULL AND m.sys_sunset IS NOT NULL AND CAST(m.dt AS TIME) BETWEEN CAST(m.sys_sunrise AS TIME) AND CAST(m.sys_sunset AS TIME)
