SELECT line_no, country_code, country_name FROM countries_parsed
