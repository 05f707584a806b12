cells AS (
    SELECT i94yr, i94mon, airline, count(*) AS arrivals FROM fact_all
    WHERE i94mode = 1 AND airline IS NOT NULL GROUP BY 1, 2, 3
)
SELECT i94yr, i94mon, airline, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94yr, i94mon) AS share FROM cells
