"""Jobs that validate, load and transform uploaded CSV files."""
