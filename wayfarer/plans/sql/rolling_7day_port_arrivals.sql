SELECT i94port, arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY i94port ORDER BY arrival_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS arrivals_7d
FROM daily
