SELECT 'arrivals' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM arrivals
UNION ALL SELECT 'code_lines', CAST(count(*) AS BIGINT) FROM code_lines
UNION ALL SELECT 'land_temperatures', CAST(count(*) AS BIGINT) FROM land_temperatures
UNION ALL SELECT 'city_demographics', CAST(count(*) AS BIGINT) FROM city_demographics
UNION ALL SELECT 'airport_codes', CAST(count(*) AS BIGINT) FROM airport_codes
