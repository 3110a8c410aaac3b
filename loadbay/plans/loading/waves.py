"""Split a load into file batches so that it can stop early without opening later files.

Each batch is about twice the size of the previous one. The data read after the first bad file is
therefore bounded by roughly the data read before it plus one initial batch, and even the largest
load needs only a few dozen batches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, when

from loadbay.functions.keys import is_valid_ledger_name
from loadbay.operators.sequences import slice_by_range, with_sliced_window_columns
from loadbay.operators.tasks import get_default_parallelism

# Estimated cost of opening a file, in bytes, so that batches of small files are bounded too.
OPENING_BYTES = 256 * 2**10
_FIRST_BATCH_BYTES_PER_CORE = 32 * 2**20


@dataclass(frozen=True)
class FileBatch:
    """A key range from ``after`` (exclusive) to ``through`` (inclusive); None means unbounded."""

    after: str | None = None
    through: str | None = None

    def holds(self, key: Column) -> Column:
        is_above_lower_bound = lit(True) if self.after is None else key > self.after
        return is_above_lower_bound & ~self.precedes(key)

    def precedes(self, key: Column) -> Column:
        return lit(False) if self.through is None else key > self.through


def plan_file_batches(
    files: DataFrame, first_batch_bytes: int | None = None
) -> list[FileBatch]:
    """Split the listed files into consecutive batches in key order.

    The first batch defaults to 32 MiB per core. The last batch ends at the first key that is not a
    valid ledger name, since no load can proceed past it.
    """
    first_batch_bytes = (
        first_batch_bytes
        or _FIRST_BATCH_BYTES_PER_CORE * get_default_parallelism(files)
    )
    key = col("file_name")
    costs = files.select(
        key, (greatest("size_bytes", lit(0)) + OPENING_BYTES).alias("cost")
    )
    total_cost, first_invalid_key = costs.agg(
        F.sum("cost"), F.min(when(~is_valid_ledger_name(key), key))
    ).first()
    boundaries = []
    if (total_cost or 0) > first_batch_bytes:
        candidates = slice_by_range(
            costs.where(FileBatch(None, first_invalid_key).holds(key)), "file_name"
        )
        cumulative = with_sliced_window_columns(
            candidates, [], ["file_name"], running_sum={"so_far": "cost"}
        )
        batch_index = floor(log2((col("so_far") - col("cost")) / first_batch_bytes + 1))
        boundaries = sorted(
            max_key
            for _, max_key in cumulative.groupBy(batch_index).agg(F.max(key)).collect()
        )[:-1]
    return list(map(FileBatch, [None, *boundaries], [*boundaries, first_invalid_key]))
