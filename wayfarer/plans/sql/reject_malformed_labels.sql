SELECT list_name, line_no, value FROM code_lines
WHERE regexp_matches(value, '[^ \t]') AND strpos(value, '=') = 0
