"""Reconciliation checks across the source, bucket, ledger and warehouse."""
