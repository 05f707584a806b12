counts AS (
    SELECT i94cit, i94mon, count(*) AS arrivals FROM fact
    WHERE i94cit IS NOT NULL AND i94yr = 2016 AND i94mon BETWEEN 1 AND 12 GROUP BY 1, 2
)
SELECT c.i94cit, c.i94mon, c.arrivals,
       CASE WHEN c.i94mon = 1 THEN NULL ELSE coalesce(p.arrivals, 0) END AS previous,
       c.arrivals - CASE WHEN c.i94mon = 1 THEN NULL ELSE coalesce(p.arrivals, 0) END AS change
FROM counts c LEFT JOIN counts p ON p.i94cit = c.i94cit AND p.i94mon = c.i94mon - 1
