"""DataFrame operators. Each takes a DataFrame plus column names and returns a DataFrame."""
