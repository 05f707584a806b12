delays AS (
    SELECT i94port, CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END - (DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) AS delay FROM staged
)
SELECT i94port, count(*) AS records, avg(delay) AS mean_delay, (count(*) FILTER (WHERE delay > 30)) / count(*) AS late_share
FROM delays WHERE delay IS NOT NULL GROUP BY i94port
