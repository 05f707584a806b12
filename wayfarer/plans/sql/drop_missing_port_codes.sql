SELECT cicid, i94mon, i94port FROM arrivals WHERE i94port IS NOT NULL
