ports_state AS (SELECT line_no, airport_code, city, regexp_extract(state_code, '^[^(#]*') AS state FROM ports_parsed),
home AS (SELECT iata_code, upper(trim(municipality)) AS city, iso_region FROM airport_codes WHERE iso_country = 'US'),
counted AS (
    SELECT p.line_no,
           (SELECT count(*) FROM home h WHERE h.city = p.city AND h.iso_region = 'US-' || p.state) AS local_airports,
           (SELECT count(*) FROM home h WHERE h.city = p.city AND h.iso_region = 'US-' || p.state AND h.iata_code = p.airport_code) AS agreeing,
           (SELECT count(*) FROM home h WHERE h.iata_code = p.airport_code) AS coded
    FROM ports_state p
)
SELECT p.line_no, p.airport_code, p.city, p.state,
       CASE WHEN c.agreeing > 0 THEN 'confirmed' WHEN c.coded > 0 THEN 'conflict' WHEN c.local_airports > 0 THEN 'city_only' ELSE 'none' END AS status,
       c.local_airports
FROM ports_state p JOIN counted c USING (line_no)
