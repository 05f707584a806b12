dated AS (
    SELECT visatype,
           (DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER))
             - CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS over
    FROM staged
),
kept AS (SELECT * FROM dated WHERE over IS NOT NULL)
SELECT visatype, count(*) AS checked, count(*) FILTER (WHERE over > 0) AS overstays,
       (count(*) FILTER (WHERE over > 0)) / count(*) AS overstay_rate,
       CAST(quantile_disc(over, 0.5) FILTER (WHERE over > 0) AS INTEGER) AS median_days_over,
       CAST(max(over) FILTER (WHERE over > 0) AS INTEGER) AS max_days_over
FROM kept GROUP BY visatype
