stays AS (
    SELECT visatype, CAST(depdate AS BIGINT) - CAST(arrdate AS BIGINT) AS stay FROM fact_all
    WHERE depdate IS NOT NULL AND arrdate IS NOT NULL AND CAST(depdate AS BIGINT) - CAST(arrdate AS BIGINT) >= 0
)
SELECT visatype, count(*) AS stays, avg(stay) AS mean_stay,
       CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_stay, CAST(max(stay) AS INTEGER) AS max_stay
FROM stays GROUP BY visatype
