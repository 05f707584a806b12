counts AS (SELECT i94yr, i94mon, i94port, count(*) AS arrivals FROM fact GROUP BY 1, 2, 3)
SELECT i94yr, i94mon, i94port, arrivals, CAST(rank() OVER (PARTITION BY i94yr, i94mon ORDER BY arrivals DESC) AS INTEGER) AS rank
FROM counts QUALIFY rank() OVER (PARTITION BY i94yr, i94mon ORDER BY arrivals DESC) <= 10
