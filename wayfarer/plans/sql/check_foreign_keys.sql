links AS (
    SELECT 'i94port' AS column_name, 'airport.airport_code' AS target, i94port AS value FROM fact UNION ALL
    SELECT 'i94mode', 'transportation_mode.code', CAST(i94mode AS VARCHAR) FROM fact UNION ALL
    SELECT 'i94cit', 'country.country_code', CAST(i94cit AS VARCHAR) FROM fact UNION ALL
    SELECT 'i94res', 'country.country_code', CAST(i94res AS VARCHAR) FROM fact UNION ALL
    SELECT 'i94addr', 'state.state_id', i94addr FROM fact UNION ALL
    SELECT 'i94visa', 'visa_status.code', CAST(i94visa AS VARCHAR) FROM fact
),
known AS (
    SELECT 'airport.airport_code' AS target, airport_code AS value FROM airport_dim UNION
    SELECT 'transportation_mode.code', CAST(code AS VARCHAR) FROM mode_dim UNION
    SELECT 'country.country_code', country_code FROM countries_parsed UNION
    SELECT 'state.state_id', state_id FROM state_dim UNION
    SELECT 'visa_status.code', code FROM visa_dim
)
SELECT 'foreign_key' AS check_name, 'immigrations' AS table_name, l.column_name, l.target,
       count(*) FILTER (l.value IS NOT NULL AND k.value IS NULL) AS observed,
       count(*) FILTER (l.value IS NOT NULL AND k.value IS NULL) = 0 AS passed
FROM links l LEFT JOIN known k ON l.target = k.target AND l.value = k.value
GROUP BY l.column_name, l.target
