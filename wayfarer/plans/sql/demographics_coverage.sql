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
    SELECT p.airport_code, p.state, m.m.tp AS total_population
    FROM ports p LEFT JOIN matchable m ON p.city = m.mcity AND p.state = m.mstate
),
per_port AS (SELECT state, airport_code, bool_or(total_population IS NOT NULL) AS covered FROM pcd GROUP BY 1, 2),
counts AS (SELECT i94port, count(*) AS n FROM fact GROUP BY i94port),
joined AS (SELECT p.state, p.covered, coalesce(c.n, 0) AS n FROM per_port p LEFT JOIN counts c ON p.airport_code = c.i94port)
SELECT state, count(*) AS ports, CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered_ports,
       CAST(sum(n) AS BIGINT) AS arrivals, CAST(sum(CASE WHEN covered THEN n ELSE 0 END) AS BIGINT) AS covered_arrivals,
       CASE WHEN sum(n) > 0 THEN sum(CASE WHEN covered THEN n ELSE 0 END) / sum(n) END AS coverage
FROM joined GROUP BY state
