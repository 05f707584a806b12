cities AS (
    SELECT city, state_code, min(state_name) AS state_name,
           min(CAST(trim(male_population) AS INTEGER)) AS male_population,
           min(CAST(trim(foreign_born) AS INTEGER)) AS foreign_born,
           min(CAST(trim(total_population) AS INTEGER)) AS total_population,
           min(CAST(trim(median_age) AS DOUBLE)) AS median_age,
           min(CAST(trim(average_household_size) AS DOUBLE)) AS average_household_size
    FROM city_demographics GROUP BY city, state_code
),
states AS (
    SELECT state_code, min(state_name) AS state_name,
           CAST(sum(male_population) AS BIGINT) AS male_population,
           CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
           sum(CASE WHEN median_age IS NOT NULL AND total_population IS NOT NULL THEN median_age * total_population END)
             / sum(CASE WHEN median_age IS NOT NULL AND total_population IS NOT NULL THEN total_population END) AS median_age,
           sum(CASE WHEN average_household_size IS NOT NULL AND total_population IS NOT NULL THEN average_household_size * total_population END)
             / sum(CASE WHEN average_household_size IS NOT NULL AND total_population IS NOT NULL THEN total_population END) AS avg_household_size
    FROM cities GROUP BY state_code
)
SELECT s.state_code AS state_id, s.state_name, s.male_population, s.foreign_born, s.median_age, s.avg_household_size, t.average_temperature
FROM states s LEFT JOIN home_state_temps t ON s.state_name = t.state_name
