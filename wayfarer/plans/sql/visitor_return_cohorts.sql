identified AS (SELECT DISTINCT adnum, traveller_id FROM admissions WHERE traveller_id IS NOT NULL),
months AS (
    SELECT DISTINCT i.traveller_id, date_trunc('month', DATE '1960-01-01' + CAST(a.arrdate AS INTEGER)) AS month
    FROM arrivals a JOIN identified i ON CAST(a.adnum AS BIGINT) = i.adnum
),
firsts AS (SELECT traveller_id, min(month) AS cohort FROM months GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_later, count(*) AS travellers,
       count(*) / (SELECT count(*) FROM firsts g WHERE g.cohort = f.cohort) AS share
FROM months m JOIN firsts f USING (traveller_id)
GROUP BY f.cohort, months_later
