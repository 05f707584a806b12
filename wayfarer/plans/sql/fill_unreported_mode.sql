SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, coalesce(CAST(trunc(i94mode) AS INTEGER), 9) AS i94mode FROM staged
