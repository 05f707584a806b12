cells AS (SELECT i94port, visatype, count(*) AS arrivals FROM fact_all GROUP BY 1, 2)
SELECT i94port, visatype, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share FROM cells
