counts AS (SELECT i94cit, count(*) AS arrivals FROM fact GROUP BY i94cit),
named AS (
    SELECT c.i94cit, n.country_name, c.arrivals FROM counts c JOIN country_first n ON CAST(c.i94cit AS VARCHAR) = n.country_code
    WHERE n.country_name IS NOT NULL
),
temps AS (SELECT upper(Country) AS country, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature FROM land_temperatures GROUP BY 1)
SELECT n.i94cit, n.country_name, n.arrivals, t.average_temperature FROM named n LEFT JOIN temps t ON n.country_name = t.country
