"""Column expressions for CSV fields, dates, object keys, text and timestamps."""
