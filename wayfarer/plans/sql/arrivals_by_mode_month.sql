counts AS (SELECT i94mon, coalesce(i94mode, 9) AS mode, count(*) AS arrivals FROM fact GROUP BY 1, 2)
SELECT c.i94mon, c.mode, m.transportation_mode, c.arrivals FROM counts c LEFT JOIN mode_first m ON c.mode = m.code
