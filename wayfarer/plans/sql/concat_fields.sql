SELECT 'countries' AS list_name, line_no, coalesce(country_code, '') || ',' || coalesce(country_name, '') AS record FROM countries_parsed
UNION ALL SELECT 'states', line_no, coalesce(state_id, '') || ',' || coalesce(state_name, '') FROM states_parsed
UNION ALL SELECT 'ports', line_no, coalesce(airport_code, '') || ',' || coalesce(city, '') || ',' || coalesce(state_code, '') FROM ports_parsed
