"""Append-only storage for streaming results that later batches can revise.

Each stored row has a signed count: positive for an insertion, negative for a retraction. A batch
therefore writes only what it changes, regardless of how its keys are distributed across the table.
Counts can be summed over any set of writes, which is how compaction drops superseded rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from loadbay.sinks.warehouse import Transaction, Warehouse

_COUNT_COLUMN = "_count"


def create_revision_table(
    warehouse: Warehouse, table: str, schema_ddl: str, *cluster_by: str
) -> None:
    warehouse.create(table, f"{schema_ddl}, {_COUNT_COLUMN} bigint", *cluster_by)


def write_revisions(
    transaction: Transaction, table: str, stored: DataFrame, new_rows: DataFrame
) -> None:
    """Replace the ``stored`` subset of the table with ``new_rows``, appending only the delta."""
    retractions = stored.withColumn(_COUNT_COLUMN, -col(_COUNT_COLUMN))
    transaction.append(
        table,
        net_counts(retractions.unionByName(new_rows.withColumn(_COUNT_COLUMN, lit(1)))),
    )


def net_counts(stored: DataFrame) -> DataFrame:
    """Sum the counts of identical rows and drop those that net to zero."""
    totals = stored.groupBy(*stored.drop(_COUNT_COLUMN).columns).agg(
        F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN)
    )
    return totals.where(col(_COUNT_COLUMN) != 0)


def get_current_rows(stored: DataFrame) -> DataFrame:
    """Reconstruct the current result from revisions, repeating each row by its net count."""
    copy_index = explode(sequence(lit(1), _COUNT_COLUMN))
    return net_counts(stored).withColumn(_COUNT_COLUMN, copy_index).drop(_COUNT_COLUMN)
