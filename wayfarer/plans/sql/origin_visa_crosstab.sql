counts AS (
    SELECT i94cit,
           count(*) FILTER (WHERE i94visa = 1) AS business,
           count(*) FILTER (WHERE i94visa = 2) AS pleasure,
           count(*) FILTER (WHERE i94visa = 3) AS student
    FROM fact WHERE i94cit IS NOT NULL GROUP BY i94cit
)
SELECT c.i94cit, n.country_name, c.business, c.pleasure, c.student
FROM counts c LEFT JOIN country_first n ON CAST(c.i94cit AS VARCHAR) = n.country_code
