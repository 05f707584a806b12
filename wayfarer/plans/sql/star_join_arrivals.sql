port_first AS (
    SELECT airport_code, arg_min(city, line_no) AS port_city, arg_min(state_code, line_no) AS port_state
    FROM ports_parsed GROUP BY airport_code
),
airport_first AS (
    SELECT airport_code, min(struct_pack(nm := airport_name IS NULL, name := airport_name, tm := airport_type IS NULL, type := airport_type)).name AS airport_name
    FROM airport_dim GROUP BY airport_code
)
SELECT f.cicid, DATE '1960-01-01' + CAST(f.arrdate AS INTEGER) AS arrival_date, p.port_city, p.port_state, a.airport_name,
       c1.country_name AS citizenship, c2.country_name AS residence, s.state_name, m.transportation_mode, v.visa_type
FROM fact f
LEFT JOIN port_first p ON f.i94port = p.airport_code
LEFT JOIN airport_first a ON f.i94port = a.airport_code
LEFT JOIN country_first c1 ON CAST(f.i94cit AS VARCHAR) = c1.country_code
LEFT JOIN country_first c2 ON CAST(f.i94res AS VARCHAR) = c2.country_code
LEFT JOIN state_first s ON s.state_id = CASE WHEN f.i94addr IN (SELECT state_id FROM state_first) THEN f.i94addr ELSE '99' END
LEFT JOIN mode_first m ON coalesce(f.i94mode, 9) = m.code
LEFT JOIN visa_first v ON CAST(f.i94visa AS VARCHAR) = v.code
