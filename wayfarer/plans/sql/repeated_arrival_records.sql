per_id AS (
    SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, count(*) AS rows FROM arrivals GROUP BY 1
),
distinct_rows AS (
    SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM arrivals) GROUP BY 1
)
SELECT p.cicid, CAST(p.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows, d.distinct_rows = 1 AS copies_only
FROM per_id p JOIN distinct_rows d USING (cicid)
WHERE p.rows > 1
