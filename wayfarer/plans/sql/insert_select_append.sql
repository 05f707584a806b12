SELECT i94mon, CAST(2 * count(*) AS BIGINT) AS rows, CAST(2 * count(*) AS BIGINT) AS null_visatype FROM fact GROUP BY i94mon
