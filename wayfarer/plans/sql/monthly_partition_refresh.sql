SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS rows FROM staged GROUP BY 1, 2
