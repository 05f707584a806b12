SELECT i94visa, coalesce(gender, 'unknown') AS gender, count(*) AS arrivals FROM fact_all GROUP BY 1, 2
