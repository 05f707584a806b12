SELECT * FROM fact_all
