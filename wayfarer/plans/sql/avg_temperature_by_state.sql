SELECT State, Country, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature,
       count(TRY_CAST(AverageTemperature AS DOUBLE)) AS readings
FROM land_temperatures GROUP BY State, Country
