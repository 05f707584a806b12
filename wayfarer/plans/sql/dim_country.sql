SELECT country_code, country_name FROM countries_parsed
