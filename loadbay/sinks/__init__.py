"""Data sinks: the warehouse, its load ledger, database tables and published CSV exports."""
