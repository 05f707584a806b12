cities AS (
    SELECT city, state_code,
           min(TRY_CAST(trim(total_population) AS INTEGER)) AS total_population,
           min(TRY_CAST(trim(median_age) AS DOUBLE)) AS median_age,
           min(TRY_CAST(trim(foreign_born) AS INTEGER)) AS foreign_born
    FROM city_demographics GROUP BY city, state_code
),
matchable AS (
    SELECT upper(trim(city)) AS mcity, state_code AS mstate,
           min(struct_pack(tp := total_population, ma := median_age, fb := foreign_born)) AS m
    FROM cities GROUP BY 1, 2
),
ports AS (
    SELECT line_no, airport_code, city, regexp_extract(state_code, '^([^(#]*)', 1) AS state FROM ports_parsed WHERE state_code IS NOT NULL
),
pcd AS (
    SELECT p.line_no, p.airport_code, p.city, p.state, m.m.tp AS total_population
    FROM ports p LEFT JOIN matchable m ON p.city = m.mcity AND p.state = m.mstate
),
one_per_code AS (
    SELECT airport_code, arg_min(city, line_no) AS city, arg_min(state, line_no) AS state, arg_min(total_population, line_no) AS total_population
    FROM pcd WHERE total_population IS NOT NULL GROUP BY airport_code
),
counts AS (SELECT i94port, count(*) AS n FROM fact GROUP BY i94port)
SELECT o.airport_code, o.city, o.state, CAST(coalesce(c.n, 0) AS BIGINT) AS arrivals, o.total_population,
       coalesce(c.n, 0) * 1000.0 / o.total_population AS per_thousand
FROM one_per_code o LEFT JOIN counts c ON o.airport_code = c.i94port
