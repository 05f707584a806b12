summary AS (
    SELECT CASE GROUPING(i94yr, i94port, i94cit, i94visa)
             WHEN 15 THEN 'all' WHEN 7 THEN 'month' WHEN 11 THEN 'port' WHEN 13 THEN 'citizenship' WHEN 14 THEN 'visa'
             WHEN 3 THEN 'month,port' WHEN 5 THEN 'month,citizenship' WHEN 6 THEN 'month,visa'
             WHEN 9 THEN 'port,citizenship' WHEN 10 THEN 'port,visa' WHEN 12 THEN 'citizenship,visa' END AS grouped_by,
           i94yr, i94mon, i94port, i94cit, i94visa, count(*) AS arrivals, count(DISTINCT cicid) AS records
    FROM fact
    GROUP BY GROUPING SETS ((), (i94yr, i94mon), (i94port), (i94cit), (i94visa), (i94yr, i94mon, i94port), (i94yr, i94mon, i94cit),
                            (i94yr, i94mon, i94visa), (i94port, i94cit), (i94port, i94visa), (i94cit, i94visa))
)
SELECT * FROM summary WHERE arrivals > 0
