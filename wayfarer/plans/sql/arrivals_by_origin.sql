counts AS (SELECT i94cit, count(*) AS arrivals FROM fact GROUP BY i94cit)
SELECT c.i94cit, n.country_name, c.arrivals FROM counts c LEFT JOIN country_first n ON CAST(c.i94cit AS VARCHAR) = n.country_code
