bucketed AS (
    SELECT CASE WHEN i94addr IN (SELECT state_id FROM state_first) THEN i94addr ELSE '99' END AS state_id FROM fact
)
SELECT b.state_id, s.state_name, count(*) AS arrivals
FROM bucketed b LEFT JOIN state_first s ON b.state_id = s.state_id
GROUP BY b.state_id, s.state_name
