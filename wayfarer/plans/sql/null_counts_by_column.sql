SELECT 'arrivals' AS table_name, 'cicid' AS column_name, CAST(count(*) FILTER (WHERE "cicid" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, CAST(count(*) FILTER (WHERE "i94yr" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, CAST(count(*) FILTER (WHERE "i94mon" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, CAST(count(*) FILTER (WHERE "i94cit" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94res' AS column_name, CAST(count(*) FILTER (WHERE "i94res" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94port' AS column_name, CAST(count(*) FILTER (WHERE "i94port" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, CAST(count(*) FILTER (WHERE "arrdate" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, CAST(count(*) FILTER (WHERE "i94mode" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, CAST(count(*) FILTER (WHERE "i94addr" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'depdate' AS column_name, CAST(count(*) FILTER (WHERE "depdate" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, CAST(count(*) FILTER (WHERE "i94bir" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, CAST(count(*) FILTER (WHERE "i94visa" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'count' AS column_name, CAST(count(*) FILTER (WHERE "count" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, CAST(count(*) FILTER (WHERE "dtadfile" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'visapost' AS column_name, CAST(count(*) FILTER (WHERE "visapost" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'occup' AS column_name, CAST(count(*) FILTER (WHERE "occup" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, CAST(count(*) FILTER (WHERE "entdepa" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, CAST(count(*) FILTER (WHERE "entdepd" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, CAST(count(*) FILTER (WHERE "entdepu" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'matflag' AS column_name, CAST(count(*) FILTER (WHERE "matflag" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'biryear' AS column_name, CAST(count(*) FILTER (WHERE "biryear" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, CAST(count(*) FILTER (WHERE "dtaddto" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'isnum' AS column_name, CAST(count(*) FILTER (WHERE "isnum" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'airline' AS column_name, CAST(count(*) FILTER (WHERE "airline" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'adnum' AS column_name, CAST(count(*) FILTER (WHERE "adnum" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'fltno' AS column_name, CAST(count(*) FILTER (WHERE "fltno" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'arrivals' AS table_name, 'visatype' AS column_name, CAST(count(*) FILTER (WHERE "visatype" IS NULL) AS BIGINT) AS nulls FROM arrivals
UNION ALL SELECT 'code_lines' AS table_name, 'list_name' AS column_name, CAST(count(*) FILTER (WHERE "list_name" IS NULL) AS BIGINT) AS nulls FROM code_lines
UNION ALL SELECT 'code_lines' AS table_name, 'line_no' AS column_name, CAST(count(*) FILTER (WHERE "line_no" IS NULL) AS BIGINT) AS nulls FROM code_lines
UNION ALL SELECT 'code_lines' AS table_name, 'value' AS column_name, CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS nulls FROM code_lines
UNION ALL SELECT 'land_temperatures' AS table_name, 'dt' AS column_name, CAST(count(*) FILTER (WHERE "dt" IS NULL) AS BIGINT) AS nulls FROM land_temperatures
UNION ALL SELECT 'land_temperatures' AS table_name, 'AverageTemperature' AS column_name, CAST(count(*) FILTER (WHERE "AverageTemperature" IS NULL) AS BIGINT) AS nulls FROM land_temperatures
UNION ALL SELECT 'land_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, CAST(count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NULL) AS BIGINT) AS nulls FROM land_temperatures
UNION ALL SELECT 'land_temperatures' AS table_name, 'State' AS column_name, CAST(count(*) FILTER (WHERE "State" IS NULL) AS BIGINT) AS nulls FROM land_temperatures
UNION ALL SELECT 'land_temperatures' AS table_name, 'Country' AS column_name, CAST(count(*) FILTER (WHERE "Country" IS NULL) AS BIGINT) AS nulls FROM land_temperatures
UNION ALL SELECT 'city_demographics' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE "city" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'state_name' AS column_name, CAST(count(*) FILTER (WHERE "state_name" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, CAST(count(*) FILTER (WHERE "median_age" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, CAST(count(*) FILTER (WHERE "male_population" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, CAST(count(*) FILTER (WHERE "female_population" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, CAST(count(*) FILTER (WHERE "total_population" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, CAST(count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, CAST(count(*) FILTER (WHERE "foreign_born" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, CAST(count(*) FILTER (WHERE "average_household_size" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, CAST(count(*) FILTER (WHERE "state_code" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'race' AS column_name, CAST(count(*) FILTER (WHERE "race" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'count' AS column_name, CAST(count(*) FILTER (WHERE "count" IS NULL) AS BIGINT) AS nulls FROM city_demographics
UNION ALL SELECT 'airport_codes' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'type' AS column_name, CAST(count(*) FILTER (WHERE "type" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE "name" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'elevation' AS column_name, CAST(count(*) FILTER (WHERE "elevation" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'continent' AS column_name, CAST(count(*) FILTER (WHERE "continent" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, CAST(count(*) FILTER (WHERE "iso_country" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, CAST(count(*) FILTER (WHERE "iso_region" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, CAST(count(*) FILTER (WHERE "municipality" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, CAST(count(*) FILTER (WHERE "gps_code" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, CAST(count(*) FILTER (WHERE "iata_code" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, CAST(count(*) FILTER (WHERE "local_code" IS NULL) AS BIGINT) AS nulls FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, CAST(count(*) FILTER (WHERE "coordinates" IS NULL) AS BIGINT) AS nulls FROM airport_codes
