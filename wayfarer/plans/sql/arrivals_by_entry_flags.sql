cells AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, entdepa, entdepd, entdepu,
           count(*) AS records, count(*) FILTER (WHERE matflag = 'M') AS matched
    FROM staged GROUP BY 1, 2, 3, 4, 5
)
SELECT i94yr, i94mon, entdepa, entdepd, entdepu, records, matched,
       records / sum(records) OVER (PARTITION BY i94yr, i94mon) AS share
FROM cells
