SELECT 'raw_readings' AS table_name, measurement_id AS key_value, count(*) AS occurrences FROM raw_readings GROUP BY 2 HAVING count(*) > 1 OR measurement_id IS NULL
UNION ALL
SELECT 'measurements', measurement_id, count(*) FROM measurements GROUP BY 2 HAVING count(*) > 1 OR measurement_id IS NULL
UNION ALL
SELECT 'cities', city_id, count(*) FROM cities GROUP BY 2 HAVING count(*) > 1 OR city_id IS NULL
UNION ALL
SELECT 'conditions', weather_id, count(*) FROM conditions GROUP BY 2 HAVING count(*) > 1 OR weather_id IS NULL
UNION ALL
SELECT 'api_responses', response_id, count(*) FROM api_responses GROUP BY 2 HAVING count(*) > 1 OR response_id IS NULL
UNION ALL
SELECT 'poll_targets', target_id, count(*) FROM poll_targets GROUP BY 2 HAVING count(*) > 1 OR target_id IS NULL
