SELECT line_no, state_id, state_name FROM states_parsed
