SELECT 1 AS attempt, true AS succeeded, CAST(count(*) AS BIGINT) AS rows FROM staged UNION ALL SELECT 2, false, CAST(count(*) AS BIGINT) FROM staged
