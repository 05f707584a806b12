SELECT city, state_name AS state, state_code, race,
       CAST(trim(median_age) AS DOUBLE) AS median_age,
       CAST(trim(male_population) AS INTEGER) AS male_population,
       CAST(trim(female_population) AS INTEGER) AS female_population,
       CAST(trim(total_population) AS INTEGER) AS total_population,
       CAST(trim(number_of_veterans) AS INTEGER) AS number_of_veterans,
       CAST(trim(foreign_born) AS INTEGER) AS foreign_born,
       CAST(trim(average_household_size) AS DOUBLE) AS average_household_size,
       CAST(trim("count") AS INTEGER) AS "count"
FROM city_demographics
