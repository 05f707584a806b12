cells AS (SELECT i94cit, i94port, count(*) AS arrivals FROM fact WHERE i94cit IS NOT NULL GROUP BY 1, 2)
SELECT i94cit, i94port, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94cit) AS share FROM cells
