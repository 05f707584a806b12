SELECT 'primary_key' AS check_name, 'immigrations' AS table_name, 'cicid' AS column_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT cicid AS k, count(*) AS n FROM fact GROUP BY cicid)
UNION ALL
SELECT 'primary_key' AS check_name, 'airport' AS table_name, 'airport_code' AS column_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT airport_code AS k, count(*) AS n FROM airport_dim GROUP BY airport_code)
UNION ALL
SELECT 'primary_key' AS check_name, 'transportation_mode' AS table_name, 'transportation_mode' AS column_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT transportation_mode AS k, count(*) AS n FROM mode_dim GROUP BY transportation_mode)
UNION ALL
SELECT 'primary_key' AS check_name, 'country' AS table_name, 'country_code' AS column_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT country_code AS k, count(*) AS n FROM country_dim GROUP BY country_code)
UNION ALL
SELECT 'primary_key' AS check_name, 'state' AS table_name, 'state_id' AS column_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS observed,
       coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) + count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT state_id AS k, count(*) AS n FROM state_dim GROUP BY state_id)
