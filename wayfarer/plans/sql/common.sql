lines_eq AS (
    SELECT list_name, line_no, value,
           trim(replace(split_part(value, '=', 1), '''', ''), ' ' || chr(9)) AS code,
           substr(value, strpos(value, '=') + 1) AS raw_label
    FROM code_lines
    WHERE strpos(value, '=') > 0
),
countries_parsed AS (
    SELECT line_no, code AS country_code,
           trim(replace(replace(raw_label, '''', ''), ',', ' '), ' ' || chr(9)) AS country_name
    FROM lines_eq WHERE list_name = 'countries' AND code <> 'country_code'
),
states_parsed AS (
    SELECT line_no, code AS state_id,
           trim(replace(replace(raw_label, '''', ''), ',', ' '), ' ' || chr(9)) AS state_name
    FROM lines_eq WHERE list_name = 'states'
),
port_labels AS (
    SELECT line_no, code AS airport_code, trim(replace(raw_label, '''', ''), ' ' || chr(9)) AS label
    FROM lines_eq WHERE list_name = 'ports' AND code <> 'airport_code'
),
ports_parsed AS (
    SELECT line_no, airport_code,
           trim(split_part(label, ',', 1), ' ' || chr(9)) AS city,
           CASE WHEN length(label) - length(replace(label, ',', '')) = 1
                THEN regexp_replace(split_part(label, ',', 2), '[ \t]', '', 'g') END AS state_code
    FROM port_labels
),
enums_parsed AS (
    SELECT list_name, line_no, code,
           trim(regexp_replace(trim(replace(raw_label, '''', ''), ' ' || chr(9)), ';$', ''), ' ' || chr(9)) AS label
    FROM lines_eq WHERE list_name IN ('modes', 'visas')
),
country_first AS (
    SELECT country_code, arg_min(country_name, line_no) AS country_name
    FROM countries_parsed GROUP BY country_code
),
state_first AS (
    SELECT state_id, arg_min(state_name, line_no) AS state_name
    FROM states_parsed WHERE state_id IS NOT NULL GROUP BY state_id
),
mode_first AS (
    SELECT TRY_CAST(code AS INTEGER) AS code, arg_min(label, line_no) AS transportation_mode
    FROM enums_parsed WHERE list_name = 'modes' GROUP BY TRY_CAST(code AS INTEGER)
),
visa_first AS (
    SELECT code, arg_min(label, line_no) AS visa_type
    FROM enums_parsed WHERE list_name = 'visas' GROUP BY code
),
staged AS (
    SELECT * FROM arrivals WHERE i94port IN (SELECT airport_code FROM ports_parsed)
),
fact_all AS (
    SELECT CAST(trunc(cicid) AS BIGINT) AS cicid,
           CAST(trunc(i94yr) AS INTEGER) AS i94yr,
           CAST(trunc(i94mon) AS INTEGER) AS i94mon,
           CAST(trunc(i94cit) AS INTEGER) AS i94cit,
           CAST(trunc(i94res) AS INTEGER) AS i94res,
           i94port,
           CAST(CAST(trunc(arrdate) AS BIGINT) AS VARCHAR) AS arrdate,
           CAST(trunc(i94mode) AS INTEGER) AS i94mode,
           i94addr,
           CAST(CAST(trunc(depdate) AS BIGINT) AS VARCHAR) AS depdate,
           CAST(trunc(i94bir) AS INTEGER) AS i94bir,
           CAST(trunc(i94visa) AS INTEGER) AS i94visa,
           visapost, occup, entdepa, entdepd, entdepu,
           CAST(trunc(biryear) AS INTEGER) AS biryear,
           gender, airline,
           CAST(trunc(adnum) AS BIGINT) AS admnum,
           fltno, visatype
    FROM staged
),
fact AS (
    SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, visapost,
           CAST(NULL AS VARCHAR) AS occup, CAST(NULL AS VARCHAR) AS entdepa, CAST(NULL AS VARCHAR) AS entdepd,
           CAST(NULL AS VARCHAR) AS entdepu, CAST(NULL AS INTEGER) AS biryear, CAST(NULL AS VARCHAR) AS gender,
           CAST(NULL AS VARCHAR) AS airline, CAST(NULL AS BIGINT) AS admnum, CAST(NULL AS VARCHAR) AS fltno,
           CAST(NULL AS VARCHAR) AS visatype
    FROM fact_all
),
us_temps AS (
    SELECT * FROM land_temperatures WHERE Country = 'United States'
),
home_state_temps AS (
    SELECT State AS state_name, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature
    FROM us_temps GROUP BY State
),
airport_dim AS (
    SELECT a.iata_code AS airport_code, p.city, p.state_code, a.name AS airport_name, a.type AS airport_type
    FROM airport_codes a JOIN ports_parsed p ON a.iata_code = p.airport_code
    WHERE a.iso_country = 'US'
),
state_dim AS (
    SELECT d.state_code AS state_id, d.state_name,
           CAST(trim(d.male_population) AS INTEGER) AS male_population,
           CAST(trim(d.foreign_born) AS INTEGER) AS foreign_born,
           CAST(trim(d.median_age) AS DOUBLE) AS median_age,
           CAST(trim(d.average_household_size) AS DOUBLE) AS avg_household_size,
           t.average_temperature
    FROM city_demographics d LEFT JOIN home_state_temps t ON d.state_name = t.state_name
),
mode_dim AS (
    SELECT TRY_CAST(code AS INTEGER) AS code, label AS transportation_mode FROM enums_parsed WHERE list_name = 'modes'
),
visa_dim AS (
    SELECT code, label AS visa_type FROM enums_parsed WHERE list_name = 'visas'
),
country_dim AS (
    SELECT country_code, country_name FROM countries_parsed
),
daily AS (
    SELECT DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_date, i94port, count(*) AS arrivals
    FROM fact GROUP BY 1, 2
)
