SELECT i94yr, i94mon, count(*) AS arrivals, count(*) FILTER (WHERE depdate IS NULL) AS without_departure,
       (count(*) FILTER (WHERE depdate IS NULL)) / count(*) AS share
FROM fact GROUP BY 1, 2
