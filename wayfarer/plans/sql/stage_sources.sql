SELECT 'temperatures' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM us_temps
UNION ALL SELECT 'immigration', count(*) FROM staged
UNION ALL SELECT 'demographics', count(*) FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*) FROM airport_codes
UNION ALL SELECT 'ports', count(*) FROM ports_parsed
UNION ALL SELECT 'countries', count(*) FROM countries_parsed
UNION ALL SELECT 'states', count(*) FROM states_parsed
UNION ALL SELECT 'modes', count(*) FROM enums_parsed WHERE list_name = 'modes'
UNION ALL SELECT 'visas', count(*) FROM enums_parsed WHERE list_name = 'visas'
