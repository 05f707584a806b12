dated AS (
    SELECT CAST(trunc(i94cit) AS INTEGER) AS i94cit, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
    FROM staged
)
SELECT i94cit, count(*) AS checked, count(*) FILTER (WHERE departure > admitted_until) AS overstays,
       (count(*) FILTER (WHERE departure > admitted_until)) / count(*) AS overstay_rate
FROM dated WHERE departure IS NOT NULL AND admitted_until IS NOT NULL GROUP BY i94cit
