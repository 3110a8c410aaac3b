"""Operators that turn raw documents into training data for language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Other columns
pass through, but are overwritten if they share a name with one of the operator's output columns.
"""
