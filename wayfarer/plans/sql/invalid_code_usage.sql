statuses AS (
    SELECT 'country' AS list, country_code AS code, line_no, country_name AS label FROM countries_parsed
    UNION ALL SELECT 'port', airport_code, line_no, label FROM port_labels
),
first_status AS (
    SELECT list, code,
           arg_min(CASE WHEN starts_with(label, 'INVALID') THEN 'invalid' WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
                        WHEN starts_with(label, 'No Country Code') OR starts_with(label, 'No PORT Code') THEN 'unassigned'
                        ELSE 'valid' END, line_no) AS status
    FROM statuses WHERE code IS NOT NULL GROUP BY list, code
),
fields AS (
    SELECT 'i94cit' AS field, 'country' AS list, CAST(i94cit AS VARCHAR) AS code FROM fact
    UNION ALL SELECT 'i94res', 'country', CAST(i94res AS VARCHAR) FROM fact
    UNION ALL SELECT 'i94port', 'port', i94port FROM fact
)
SELECT f.field, CASE WHEN f.code IS NULL THEN 'missing' WHEN s.status IS NULL THEN 'unlisted' ELSE s.status END AS status,
       count(*) AS arrivals
FROM fields f LEFT JOIN first_status s ON f.list = s.list AND f.code = s.code
GROUP BY 1, 2
