SELECT 'not_empty' AS check_name, 'airport' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM airport_dim
UNION ALL SELECT 'not_empty', 'immigrations', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), count(*) > 0 FROM fact
