SELECT 'immigrations' AS table_name, 'i94port' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(i94port) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(i94port) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'i94addr' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(i94addr) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(i94addr) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'depdate' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(depdate) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(depdate) > 10) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'visapost' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(visapost) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(visapost) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'occup' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(occup) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(occup) > 10) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'entdepa' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(entdepa) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(entdepa) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'entdepd' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(entdepd) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(entdepd) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'entdepu' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(entdepu) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(entdepu) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'gender' AS column_name, 'max_length_2' AS rule, CAST(count(*) FILTER (WHERE length(gender) > 2) AS BIGINT) AS observed, count(*) FILTER (WHERE length(gender) > 2) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'airline' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(airline) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(airline) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'fltno' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(fltno) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(fltno) > 10) = 0 AS passed FROM fact
UNION ALL SELECT 'immigrations' AS table_name, 'visatype' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(visatype) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(visatype) > 5) = 0 AS passed FROM fact
UNION ALL SELECT 'airport' AS table_name, 'airport_code' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(airport_code) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(airport_code) > 5) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'airport' AS table_name, 'city' AS column_name, 'max_length_40' AS rule, CAST(count(*) FILTER (WHERE length(city) > 40) AS BIGINT) AS observed, count(*) FILTER (WHERE length(city) > 40) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'airport' AS table_name, 'state_code' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(state_code) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(state_code) > 10) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'airport' AS table_name, 'airport_name' AS column_name, 'max_length_40' AS rule, CAST(count(*) FILTER (WHERE length(airport_name) > 40) AS BIGINT) AS observed, count(*) FILTER (WHERE length(airport_name) > 40) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'airport' AS table_name, 'airport_type' AS column_name, 'max_length_40' AS rule, CAST(count(*) FILTER (WHERE length(airport_type) > 40) AS BIGINT) AS observed, count(*) FILTER (WHERE length(airport_type) > 40) = 0 AS passed FROM airport_dim
UNION ALL SELECT 'transportation_mode' AS table_name, 'transportation_mode' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(transportation_mode) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(transportation_mode) > 10) = 0 AS passed FROM mode_dim
UNION ALL SELECT 'country' AS table_name, 'country_code' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(country_code) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(country_code) > 5) = 0 AS passed FROM country_dim
UNION ALL SELECT 'country' AS table_name, 'country_name' AS column_name, 'max_length_25' AS rule, CAST(count(*) FILTER (WHERE length(country_name) > 25) AS BIGINT) AS observed, count(*) FILTER (WHERE length(country_name) > 25) = 0 AS passed FROM country_dim
UNION ALL SELECT 'state' AS table_name, 'state_id' AS column_name, 'max_length_5' AS rule, CAST(count(*) FILTER (WHERE length(state_id) > 5) AS BIGINT) AS observed, count(*) FILTER (WHERE length(state_id) > 5) = 0 AS passed FROM state_dim
UNION ALL SELECT 'state' AS table_name, 'state_name' AS column_name, 'max_length_20' AS rule, CAST(count(*) FILTER (WHERE length(state_name) > 20) AS BIGINT) AS observed, count(*) FILTER (WHERE length(state_name) > 20) = 0 AS passed FROM state_dim
UNION ALL SELECT 'visa_status' AS table_name, 'code' AS column_name, 'max_length_10' AS rule, CAST(count(*) FILTER (WHERE length(code) > 10) AS BIGINT) AS observed, count(*) FILTER (WHERE length(code) > 10) = 0 AS passed FROM visa_dim
UNION ALL SELECT 'visa_status' AS table_name, 'visa_type' AS column_name, 'max_length_20' AS rule, CAST(count(*) FILTER (WHERE length(visa_type) > 20) AS BIGINT) AS observed, count(*) FILTER (WHERE length(visa_type) > 20) = 0 AS passed FROM visa_dim
UNION ALL SELECT 'immigrations', 'cicid', 'not_null', CAST(count(*) FILTER (WHERE cicid IS NULL) AS BIGINT), count(*) FILTER (WHERE cicid IS NULL) = 0 FROM fact
UNION ALL SELECT 'airport', 'airport_code', 'not_null', CAST(count(*) FILTER (WHERE airport_code IS NULL) AS BIGINT), count(*) FILTER (WHERE airport_code IS NULL) = 0 FROM airport_dim
UNION ALL SELECT 'transportation_mode', 'code', 'not_null', CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT), count(*) FILTER (WHERE code IS NULL) = 0 FROM mode_dim
