"""Data sources: buckets of CSV files, databases and folders of Parquet tables."""
