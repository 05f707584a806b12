SELECT i94port, count(*) AS arrivals FROM arrivals
WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT airport_code FROM ports_parsed WHERE airport_code IS NOT NULL)
GROUP BY i94port
