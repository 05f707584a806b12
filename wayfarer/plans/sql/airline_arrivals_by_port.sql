SELECT i94port, airline, count(*) AS arrivals FROM fact_all WHERE i94mode = 1 AND airline IS NOT NULL GROUP BY 1, 2
