"""Load delivered CSV files into the warehouse."""
