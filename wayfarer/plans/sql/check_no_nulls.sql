SELECT 'no_nulls' AS check_name, 'airport' AS table_name, 'airport_name' AS column_name,
       CAST(count(*) FILTER (WHERE airport_name IS NULL) AS BIGINT) AS observed, count(*) FILTER (WHERE airport_name IS NULL) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'no_nulls', 'immigrations', 'i94port', CAST(count(*) FILTER (WHERE i94port IS NULL) AS BIGINT), count(*) FILTER (WHERE i94port IS NULL) = 0 FROM fact
