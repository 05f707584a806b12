SELECT cicid, i94mon, arrdate FROM arrivals WHERE i94port IS NULL
