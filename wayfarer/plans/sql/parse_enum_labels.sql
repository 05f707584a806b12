SELECT list_name, line_no, code, label FROM enums_parsed
