SELECT i94cit, i94res, count(*) AS arrivals FROM fact
WHERE i94cit IS NOT NULL AND i94res IS NOT NULL AND i94cit <> i94res GROUP BY 1, 2
