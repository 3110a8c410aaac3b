"""Exactly-once delivery of a stream into warehouse tables.

None of these jobs sets a watermark. Data can arrive months late and must still be counted, so
deduplication state is retained indefinitely, on disk.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from loadbay.sinks.warehouse import Transform, Transaction, Warehouse

_BATCHES_PER_COMPACTION = 50
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_transactional_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
    fold: Transform | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` for each micro-batch, inside a transaction.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the stream processes the
    available data and stops. The batch ID is committed with the batch's changes, so a batch that
    Spark replays after a restart is a no-op. The checkpoint is stored in the warehouse, under
    ``name``. Periodically, a batch also compacts the small writes in the tables it changed.
    Compaction of the table ``name`` applies ``fold``, which may drop superseded rows.
    """
    batch_id_key = f"stream:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id <= transaction.marks.get(batch_id_key, -1):
                # A replayed batch must still be evaluated so that Spark updates its state store.
                batch.write.format("noop").mode("append").save()
                return
            process_batch(transaction, batch)
            if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
                for table in transaction.changed_tables():
                    transaction.compact(table, fold=fold if table == name else None)
            transaction.marks[batch_id_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.location / f"_streams/{name}").uri)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _use_rocksdb_state_store(df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB, respecting any settings already on the session.

    A stream copies the configuration when it starts, so the defaults can be unset afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires ``update`` mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if and only if all its occurrences have the
    same batch timestamp.
    """
    timestamped = df.withColumn("_seen", current_timestamp())
    is_new = (F.min("_seen") == F.max("_seen")).alias("_is_new")
    return timestamped.groupBy(*df.columns).agg(is_new).where("_is_new").drop("_is_new")


def add_to_totals(
    transaction: Transaction, table: str, keys: list[str], deltas: DataFrame
) -> DataFrame:
    """Return the table's totals per key plus ``deltas``, which must have the same columns."""
    metric_fields = [
        field for field in transaction.schema(table) if field.name not in keys
    ]
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in metric_fields
    )
    return deltas.unionByName(transaction.read(table)).groupBy(*keys).agg(*sums)
