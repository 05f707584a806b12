SELECT 'not_empty' AS check_name, 'airport' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM airport_dim
UNION ALL SELECT 'not_empty', 'immigrations', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), count(*) > 0 FROM fact
UNION ALL SELECT 'no_nulls', 'airport', 'airport_name',
       CAST(count(*) FILTER (WHERE airport_name IS NULL) AS BIGINT), count(*) FILTER (WHERE airport_name IS NULL) = 0 FROM airport_dim
UNION ALL SELECT 'no_nulls', 'immigrations', 'i94port', CAST(count(*) FILTER (WHERE i94port IS NULL) AS BIGINT), count(*) FILTER (WHERE i94port IS NULL) = 0 FROM fact
