labelled AS (
    SELECT 'countries' AS list_name, line_no, country_code AS code, country_name AS label FROM countries_parsed
    UNION ALL
    SELECT 'ports', line_no, airport_code, label FROM port_labels
)
SELECT list_name, line_no, code,
       CASE WHEN starts_with(label, 'INVALID') THEN 'invalid'
            WHEN starts_with(label, 'Collapsed') THEN 'collapsed'
            WHEN starts_with(label, 'No Country Code') OR starts_with(label, 'No PORT Code') THEN 'unassigned'
            ELSE 'valid' END AS status
FROM labelled
