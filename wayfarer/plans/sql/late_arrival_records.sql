dated AS (
    SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
           DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
           CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added_date
    FROM arrivals
),
flagged AS (
    SELECT cicid, i94mon, arrival_date, added_date,
           CAST(added_date - arrival_date AS INTEGER) AS lag_days,
           coalesce(added_date - arrival_date > 30, false) AS late,
           coalesce(month(arrival_date) <> i94mon OR year(arrival_date) <> i94yr, false) AS misfiled
    FROM dated
)
SELECT * FROM flagged WHERE late OR misfiled
