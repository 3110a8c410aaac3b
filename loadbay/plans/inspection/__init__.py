"""Inspect and profile delivered files without loading them."""
