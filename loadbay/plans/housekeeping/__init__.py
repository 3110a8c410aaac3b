"""Bucket housekeeping: inventory, missing deliveries and cleanup."""
