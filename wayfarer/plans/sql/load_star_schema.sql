SELECT 'immigrations' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fact
UNION ALL SELECT 'airport', count(*) FROM airport_dim
UNION ALL SELECT 'transportation_mode', count(*) FROM mode_dim
UNION ALL SELECT 'country', count(*) FROM country_dim
UNION ALL SELECT 'state', count(*) FROM state_dim
UNION ALL SELECT 'visa_status', count(*) FROM visa_dim
