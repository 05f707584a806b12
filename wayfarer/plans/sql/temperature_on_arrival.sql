readings AS (
    SELECT upper(trim(State)) AS state, TRY_CAST(dt AS DATE) AS reading_date, max(TRY_CAST(AverageTemperature AS DOUBLE)) AS temperature
    FROM us_temps
    WHERE TRY_CAST(dt AS DATE) IS NOT NULL AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
    GROUP BY 1, 2
),
arrived AS (
    SELECT f.cicid, f.i94addr, DATE '1960-01-01' + CAST(f.arrdate AS INTEGER) AS arrival_date, upper(trim(s.state_name)) AS state
    FROM fact f LEFT JOIN state_first s ON f.i94addr = s.state_id
),
latest AS (
    SELECT a.i94addr, a.arrival_date, max(r.reading_date) AS reading_date, arg_max(r.temperature, r.reading_date) AS temperature
    FROM (SELECT DISTINCT i94addr, arrival_date, state FROM arrived) a
    JOIN readings r ON r.state = a.state AND r.reading_date <= a.arrival_date AND month(r.reading_date) = month(a.arrival_date)
    GROUP BY 1, 2
)
SELECT a.cicid, a.i94addr, a.arrival_date, l.reading_date, l.temperature
FROM arrived a LEFT JOIN latest l ON a.i94addr = l.i94addr AND a.arrival_date = l.arrival_date
