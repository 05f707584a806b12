total AS (SELECT count(*) AS n FROM fact_all),
counted AS (
    SELECT i94cit, i94port, airline, i94visa, GROUPING(i94cit, i94port, airline, i94visa) AS g, count(*) AS n
    FROM fact_all
    GROUP BY CUBE (i94cit, i94port, airline, i94visa)
),
patterns AS (
    SELECT i94cit, i94port, airline, i94visa, n, bit_count(15 - g) AS items
    FROM counted
    WHERE (g & 8 > 0 OR i94cit IS NOT NULL) AND (g & 4 > 0 OR i94port IS NOT NULL)
      AND (g & 2 > 0 OR airline IS NOT NULL) AND (g & 1 > 0 OR i94visa IS NOT NULL)
),
rules AS (
    SELECT p.*, c.consequent
    FROM patterns p, (VALUES ('i94cit'), ('i94port'), ('airline'), ('i94visa')) c(consequent)
    WHERE p.items > 1 AND p.n >= 0.001 * (SELECT n FROM total)
      AND CASE c.consequent WHEN 'i94cit' THEN p.i94cit IS NOT NULL WHEN 'i94port' THEN p.i94port IS NOT NULL
                            WHEN 'airline' THEN p.airline IS NOT NULL ELSE p.i94visa IS NOT NULL END
)
SELECT r.i94cit, r.i94port, r.airline, r.i94visa, r.consequent, r.n AS rows,
       r.n / t.n AS support, r.n / a.n AS confidence, (r.n / a.n) / (b.n / t.n) AS lift
FROM rules r, total t, patterns a, patterns b
WHERE a.items = r.items - 1 AND b.items = 1
  AND a.i94cit IS NOT DISTINCT FROM CASE WHEN r.consequent <> 'i94cit' THEN r.i94cit END
  AND a.i94port IS NOT DISTINCT FROM CASE WHEN r.consequent <> 'i94port' THEN r.i94port END
  AND a.airline IS NOT DISTINCT FROM CASE WHEN r.consequent <> 'airline' THEN r.airline END
  AND a.i94visa IS NOT DISTINCT FROM CASE WHEN r.consequent <> 'i94visa' THEN r.i94visa END
  AND b.i94cit IS NOT DISTINCT FROM CASE WHEN r.consequent = 'i94cit' THEN r.i94cit END
  AND b.i94port IS NOT DISTINCT FROM CASE WHEN r.consequent = 'i94port' THEN r.i94port END
  AND b.airline IS NOT DISTINCT FROM CASE WHEN r.consequent = 'airline' THEN r.airline END
  AND b.i94visa IS NOT DISTINCT FROM CASE WHEN r.consequent = 'i94visa' THEN r.i94visa END
