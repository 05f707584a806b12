SELECT table_name, false AS registered, rows FROM (SELECT 'staging_temperatures' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM us_temps
UNION ALL SELECT 'staging_immigration', count(*) FROM staged
UNION ALL SELECT 'staging_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'staging_airport_codes', count(*) FROM airport_codes
UNION ALL SELECT 'staging_ports', count(*) FROM ports_parsed
UNION ALL SELECT 'staging_countries', count(*) FROM countries_parsed
UNION ALL SELECT 'staging_states', count(*) FROM states_parsed
UNION ALL SELECT 'staging_modes', count(*) FROM enums_parsed WHERE list_name = 'modes'
UNION ALL SELECT 'staging_visas', count(*) FROM enums_parsed WHERE list_name = 'visas')
