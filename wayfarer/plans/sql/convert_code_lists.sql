kinds AS (
    SELECT list_name,
           CASE WHEN regexp_full_match(value, '\s*') THEN 'blank'
                WHEN strpos(value, '=') = 0 THEN 'rejected'
                WHEN trim(replace(split_part(value, '=', 1), '''', ''), ' ' || chr(9)) IN ('country_code', 'airport_code') THEN 'header'
                ELSE 'parsed' END AS kind
    FROM code_lines
),
lists AS (SELECT * FROM (VALUES ('countries'), ('ports'), ('states'), ('modes'), ('visas')) v(list_name))
SELECT l.list_name,
       CAST(count(k.kind) FILTER (WHERE k.kind = 'parsed') AS BIGINT) AS parsed,
       CAST(count(k.kind) FILTER (WHERE k.kind = 'rejected') AS BIGINT) AS rejected,
       CAST(count(k.kind) FILTER (WHERE k.kind = 'blank') AS BIGINT) AS blank,
       CAST(count(k.kind) FILTER (WHERE k.kind = 'header') AS BIGINT) AS header
FROM lists l LEFT JOIN kinds k ON l.list_name = k.list_name GROUP BY l.list_name
