"""Registry of the queries that run on a directory of the sales tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.auditing import queries as auditing
from loadbay.plans.extraction import queries as extraction
from loadbay.plans.housekeeping import queries as housekeeping
from loadbay.plans.inspection import queries as inspection
from loadbay.plans.loading import queries as loading
from loadbay.plans.maintenance import queries as maintenance
from loadbay.plans.reporting import queries as reporting
from loadbay.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    extraction,
    inspection,
    loading,
    auditing,
    maintenance,
    reporting,
    housekeeping,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
