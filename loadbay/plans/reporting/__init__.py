"""Profiles and summaries of loaded tables."""
