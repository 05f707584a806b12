SELECT CAST(trunc(s.cicid) AS BIGINT) AS cicid, s.i94addr,
       CASE WHEN s.i94addr IN (SELECT state_id FROM states_parsed WHERE state_id IS NOT NULL) THEN s.i94addr ELSE '99' END AS state_id
FROM staged s
