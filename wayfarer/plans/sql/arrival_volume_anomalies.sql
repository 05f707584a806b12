in_year AS (SELECT * FROM daily WHERE arrival_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'),
stats AS (
    SELECT i94port, sum(arrivals) / 366.0 AS mean,
           sqrt(greatest(sum(arrivals * arrivals) / 366.0 - (sum(arrivals) / 366.0) ^ 2, 0)) AS stddev
    FROM in_year GROUP BY i94port
)
SELECT d.i94port, d.arrival_date, d.arrivals, s.mean, s.stddev FROM in_year d JOIN stats s USING (i94port)
WHERE d.arrivals > s.mean + 3 * s.stddev
