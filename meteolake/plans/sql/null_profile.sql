SELECT 'measurement_id' AS column_name, count(*) FILTER (WHERE measurement_id IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'weather_id' AS column_name, count(*) FILTER (WHERE weather_id IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'weather_main' AS column_name, count(*) FILTER (WHERE weather_main IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'weather_description' AS column_name, count(*) FILTER (WHERE weather_description IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'weather_icon' AS column_name, count(*) FILTER (WHERE weather_icon IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'base' AS column_name, count(*) FILTER (WHERE base IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'temperature' AS column_name, count(*) FILTER (WHERE temperature IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'feels_like' AS column_name, count(*) FILTER (WHERE feels_like IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'temp_min' AS column_name, count(*) FILTER (WHERE temp_min IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'temp_max' AS column_name, count(*) FILTER (WHERE temp_max IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'pressure' AS column_name, count(*) FILTER (WHERE pressure IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'humidity' AS column_name, count(*) FILTER (WHERE humidity IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'visibility' AS column_name, count(*) FILTER (WHERE visibility IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'wind_speed' AS column_name, count(*) FILTER (WHERE wind_speed IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'wind_deg' AS column_name, count(*) FILTER (WHERE wind_deg IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'clouds_all' AS column_name, count(*) FILTER (WHERE clouds_all IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'dt' AS column_name, count(*) FILTER (WHERE dt IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'sys_type' AS column_name, count(*) FILTER (WHERE sys_type IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'sys_id' AS column_name, count(*) FILTER (WHERE sys_id IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'sys_country' AS column_name, count(*) FILTER (WHERE sys_country IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'sys_sunrise' AS column_name, count(*) FILTER (WHERE sys_sunrise IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'sys_sunset' AS column_name, count(*) FILTER (WHERE sys_sunset IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'timezone' AS column_name, count(*) FILTER (WHERE timezone IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
UNION ALL
SELECT 'cod' AS column_name, count(*) FILTER (WHERE cod IS NULL) AS null_count, count(*) AS total_rows FROM raw_readings
