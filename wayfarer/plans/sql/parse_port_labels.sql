SELECT line_no, airport_code, city, state_code FROM ports_parsed
