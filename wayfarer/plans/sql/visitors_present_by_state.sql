placed AS (
    SELECT coalesce(s.state_id, '99') AS state_id, DATE '1960-01-01' + CAST(f.arrdate AS INTEGER) AS arrived, DATE '1960-01-01' + CAST(f.depdate AS INTEGER) AS departed
    FROM fact f LEFT JOIN state_first s ON f.i94addr = s.state_id
),
days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
stays AS (SELECT state_id, arrived, departed, count(*) AS n FROM placed GROUP BY ALL)
SELECT s.state_id, d.day,
       CAST(coalesce(sum(s.n) FILTER (s.arrived <= d.day AND s.departed >= d.day), 0) AS BIGINT) AS present,
       CAST(coalesce(sum(s.n) FILTER (s.arrived <= d.day AND s.departed IS NULL), 0) AS BIGINT) AS no_departure
FROM stays s CROSS JOIN days d
GROUP BY s.state_id, d.day
