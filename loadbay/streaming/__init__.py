"""Streaming jobs that update tables from incoming files, bucket notifications and CDC events."""
