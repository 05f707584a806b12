checked AS (
    SELECT i94port IS NULL AS missing_port,
           i94port IS NOT NULL AND i94port NOT IN (SELECT airport_code FROM ports_parsed WHERE airport_code IS NOT NULL) AS unlisted_port,
           coalesce(depdate < arrdate, false) AS departure_before_arrival,
           coalesce(i94bir < 0 OR i94bir > 120, false) AS bad_age
    FROM arrivals
)
SELECT 'missing_port' AS rule, CAST(count(*) FILTER (WHERE missing_port) AS BIGINT) AS rows_failed FROM checked
UNION ALL SELECT 'unlisted_port', count(*) FILTER (WHERE unlisted_port) FROM checked
UNION ALL SELECT 'departure_before_arrival', count(*) FILTER (WHERE departure_before_arrival) FROM checked
UNION ALL SELECT 'bad_age', count(*) FILTER (WHERE bad_age) FROM checked
UNION ALL SELECT 'accepted', count(*) FILTER (WHERE NOT (missing_port OR unlisted_port OR departure_before_arrival OR bad_age)) FROM checked
