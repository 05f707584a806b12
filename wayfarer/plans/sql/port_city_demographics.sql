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
)
SELECT p.line_no, p.airport_code, p.city, p.state, m.m.tp AS total_population, m.m.ma AS median_age, m.m.fb AS foreign_born
FROM ports p LEFT JOIN matchable m ON p.city = m.mcity AND p.state = m.mstate
