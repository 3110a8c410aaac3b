"""Spark ETL that moves tables from a database to a warehouse via CSV files in a bucket."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers are serialized with their
# task. The package then only has to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
