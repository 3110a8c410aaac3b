"""Maintenance jobs that correct and refresh existing warehouse tables."""
