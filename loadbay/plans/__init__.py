"""Batch jobs, with one package per stage of the delivery lifecycle.

In each package, ``queries.py`` runs the jobs on a folder of sales tables, and the ``.sql`` files
provide independent reference implementations for the tests.
"""
