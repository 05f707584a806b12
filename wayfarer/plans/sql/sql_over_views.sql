SELECT * FROM arrivals WHERE i94port IN (SELECT airport_code FROM ports_parsed)
