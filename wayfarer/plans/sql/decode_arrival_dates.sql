SELECT CAST(trunc(cicid) AS BIGINT) AS cicid,
       CAST(CAST(trunc(arrdate) AS BIGINT) AS VARCHAR) AS arrdate_text,
       DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       CAST(CAST(trunc(depdate) AS BIGINT) AS VARCHAR) AS depdate_text,
       DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date,
       CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added_date,
       CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
FROM staged
