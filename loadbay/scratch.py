"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer a measured size instead of an estimate.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from loadbay.settings import MissingSettings
from loadbay.storage import Location, WorkFolders

_WORK_SETTING = "spark.loadbay.work.dir"
_WORK_NAME = "loadbay-work"
_scope: ContextVar[WorkFolders | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame, ``rows``, and the ``folder`` it is read from."""

    folder: Location
    rows: DataFrame


def get_shared_folder(spark: SparkSession) -> Location:
    """Return this application's folder under ``spark.checkpoint.dir``."""
    spark_context = spark.sparkContext
    if spark_context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and spark_context.master.partition("[")[0] != "local":
            raise MissingSettings(["spark.checkpoint.dir"])
        spark_context.setCheckpointDir(configured_dir or _get_local_folder())
    return Location.of(spark_context.getCheckpointDir())


def _get_local_folder() -> str:
    """Return a fixed per-user temp folder, so local sessions can find a killed session's files."""
    folder = os.path.join(tempfile.gettempdir(), f"loadbay-{os.getuid()}")
    os.makedirs(folder, mode=0o700, exist_ok=True)
    if os.lstat(folder).st_uid != os.getuid():
        raise MissingSettings(["spark.checkpoint.dir"])
    return folder


def get_work_folder(spark: SparkSession, destination: Location) -> Location:
    """Return the folder for staged and replaced versions of ``destination``, which loaders skip.

    Versions are moved in and out by rename, so it must be on the same filesystem. The order of
    preference is ``spark.loadbay.work.dir``, ``spark.checkpoint.dir``, then the bucket root.
    """
    configured_dir = spark.conf.get(_WORK_SETTING, None)
    if configured_dir and Location.of(configured_dir).volume() == destination.volume():
        return Location.of(configured_dir)
    if (
        checkpoint_root := get_shared_folder(spark).parent
    ).volume() == destination.volume():
        return checkpoint_root / _WORK_NAME
    if destination.is_mounted:
        raise ValueError(
            f"set {_WORK_SETTING} to a folder on the filesystem of {destination.uri}"
        )
    return destination.top / _WORK_NAME


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a new scratch path, kept outside a ``scratch_scope`` as lazy results may read it."""
    return (_scope.get() or WorkFolders()).new(get_shared_folder(spark), "loadbay-")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block."""
    with WorkFolders() as folders:
        token = _scope.set(folders)
        try:
            yield
        finally:
            _scope.reset(token)


def write_parquet(
    rows: DataFrame, folder: Location, *partition_by: str, **options
) -> None:
    """Write Parquet to a new folder. Nothing reads it mid-write, so ``_SUCCESS`` is omitted."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options).parquet(
        folder.uri, partitionBy=list(partition_by) or None
    )


def store(rows: DataFrame, reader: SparkSession | None = None) -> MaterializedTable:
    """Write ``rows`` to a scratch folder and read them back in ``reader`` or their own session."""
    folder = new_scratch_folder(rows.sparkSession)
    write_parquet(rows, folder)
    reader = (reader or rows.sparkSession).read.schema(rows.schema)
    return MaterializedTable(folder, reader.parquet(folder.uri))


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and return the stored result, read by session ``reader`` if given."""
    return store(rows, reader).rows


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Plan and write one or more same-schema DataFrames one at a time, and return their union."""
    tables = [store(df) for df in dfs]
    reader = tables[0].rows.sparkSession.read.schema(tables[0].rows.schema)
    return reader.parquet(*(table.folder.uri for table in tables))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the SQL aggregates observed during the same pass."""
    observation = Observation()
    metric_exprs = [
        expr(f"{expression} AS `{name}`") for name, expression in metrics.items()
    ]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
