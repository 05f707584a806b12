"""DataFrame-to-DataFrame operators: parsing, cleaning, model loads, checks and analytics."""
