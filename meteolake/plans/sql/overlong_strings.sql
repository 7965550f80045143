WITH v AS (
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'city_name' AS column_name, CAST(length(city_name) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'longitude' AS column_name, CAST(length(longitude) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'latitude' AS column_name, CAST(length(latitude) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'weather_main' AS column_name, CAST(length(weather_main) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'weather_description' AS column_name, CAST(length(weather_description) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'weather_icon' AS column_name, CAST(length(weather_icon) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'base' AS column_name, CAST(length(base) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'sys_country' AS column_name, CAST(length(sys_country) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'raw_readings' AS table_name, measurement_id AS row_key, 'cod' AS column_name, CAST(length(cod) AS INTEGER) AS length FROM raw_readings
  UNION ALL
  SELECT 'cities' AS table_name, city_id AS row_key, 'city_name' AS column_name, CAST(length(city_name) AS INTEGER) AS length FROM cities
  UNION ALL
  SELECT 'cities' AS table_name, city_id AS row_key, 'longitude' AS column_name, CAST(length(longitude) AS INTEGER) AS length FROM cities
  UNION ALL
  SELECT 'cities' AS table_name, city_id AS row_key, 'latitude' AS column_name, CAST(length(latitude) AS INTEGER) AS length FROM cities
  UNION ALL
  SELECT 'conditions' AS table_name, weather_id AS row_key, 'weather_main' AS column_name, CAST(length(weather_main) AS INTEGER) AS length FROM conditions
  UNION ALL
  SELECT 'conditions' AS table_name, weather_id AS row_key, 'weather_description' AS column_name, CAST(length(weather_description) AS INTEGER) AS length FROM conditions
)
SELECT * FROM v WHERE length > 255
