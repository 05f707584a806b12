identified AS (SELECT DISTINCT adnum, traveller_id FROM admissions WHERE traveller_id IS NOT NULL),
visit_rows AS (
    SELECT i.traveller_id, a.arrdate, a.depdate,
           row_number() OVER (PARTITION BY i.traveller_id, a.arrdate
                              ORDER BY TRY_CAST(TRY_STRPTIME(CASE WHEN regexp_full_match(a.dtadfile, '[0-9]{8}') THEN a.dtadfile END, '%Y%m%d') AS DATE) DESC NULLS LAST, a.depdate DESC NULLS LAST) AS r
    FROM arrivals a JOIN identified i ON CAST(a.adnum AS BIGINT) = i.adnum
),
visits AS (
    SELECT traveller_id, CAST(row_number() OVER (PARTITION BY traveller_id ORDER BY arrdate) AS INTEGER) AS visit_no,
           DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_date, DATE '1960-01-01' + CAST(depdate AS INTEGER) AS departure_date
    FROM visit_rows WHERE r = 1
)
SELECT traveller_id, visit_no, arrival_date, departure_date,
       CAST(arrival_date - lag(departure_date) OVER (PARTITION BY traveller_id ORDER BY visit_no) AS INTEGER) AS days_away
FROM visits
