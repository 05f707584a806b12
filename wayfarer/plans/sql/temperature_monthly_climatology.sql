SELECT State, TRY_CAST(substr(dt, 6, 2) AS INTEGER) AS month, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS average_temperature,
       count(TRY_CAST(AverageTemperature AS DOUBLE)) AS readings
FROM us_temps GROUP BY 1, 2
