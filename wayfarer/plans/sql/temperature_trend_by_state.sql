annual AS (
    SELECT State, TRY_CAST(substr(dt, 1, 4) AS INTEGER) AS year, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS t
    FROM us_temps WHERE TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL GROUP BY 1, 2
)
SELECT State, count(*) AS years, CASE WHEN count(*) >= 2 THEN regr_slope(t, year) * 10 END AS trend_per_decade FROM annual WHERE year IS NOT NULL GROUP BY State
