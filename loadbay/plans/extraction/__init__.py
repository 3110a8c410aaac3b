"""Extract tables from the source database and publish them as CSV."""
