cells AS (SELECT i94cit, i94visa, count(*) AS n FROM fact WHERE i94cit IS NOT NULL AND i94visa IS NOT NULL GROUP BY 1, 2),
framed AS (
    SELECT n, i94cit, i94visa, sum(n) OVER (PARTITION BY i94cit) AS rt, sum(n) OVER (PARTITION BY i94visa) AS ct FROM cells
),
summary AS (
    SELECT sum(n * n / (rt * ct)) AS ratio, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs,
           count(DISTINCT i94cit) AS origins, count(DISTINCT i94visa) AS categories
    FROM framed
)
SELECT CASE WHEN least(origins, categories) > 1
            THEN least(sqrt(greatest(ratio - 1, 0) / (least(origins, categories) - 1)), 1.0) END AS cramers_v,
       pairs, CAST(origins AS BIGINT) AS origins, CAST(categories AS BIGINT) AS categories
FROM summary
