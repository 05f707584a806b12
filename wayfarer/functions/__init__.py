"""Column expressions shared by the operators: text cleanup, date decoding and label tags."""
