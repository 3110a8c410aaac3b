"""Watermark-based incremental export of the rows that changed since the previous run."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.functions.times import utc_timestamp_literal
from loadbay.operators.rows import column
from loadbay.sinks.exports import publish_folder, read_folder
from loadbay.storage import Location


@dataclass(frozen=True)
class ExtractWatermark:
    """The run number and cutoff of the last completed export."""

    run_no: int = 0
    cutoff: datetime | None = None


class IncrementalExtract:
    """Exports ``source`` to ``destination/run_no=N``, one ``time_column`` range per run.

    The range is a simple predicate that Spark pushes down to the database or the Parquet scan. The
    watermark is saved after the export, so a run that fails in between is retried with the same
    run number and overwrites its own output.
    """

    def __init__(
        self, source: DataFrame, time_column: str, destination: Location | str
    ):
        self._source = source
        self._time = column(time_column)
        self._destination = Location.of(destination)
        self._position_file = self._destination / "_position.json"

    def position(self) -> ExtractWatermark:
        if not self._position_file.exists():
            return ExtractWatermark()
        state = json.loads(self._position_file.read_text())
        return ExtractWatermark(
            state["run_no"], datetime.fromisoformat(state["cutoff"])
        )

    def export(self, cutoff: datetime) -> ExtractWatermark:
        """Write the rows from the saved watermark up to ``cutoff``, without advancing the watermark.

        The first run also includes rows with a null timestamp. A cutoff at or before the watermark
        is a no-op.
        """
        watermark = self.position()
        if watermark.cutoff is not None and cutoff <= watermark.cutoff:
            return watermark
        predicate = self._time < utc_timestamp_literal(cutoff)
        if watermark.cutoff is None:
            predicate |= self._time.isNull()
        else:
            predicate &= self._time >= utc_timestamp_literal(watermark.cutoff)
        publish_folder(
            self._source.where(predicate),
            self._destination / f"run_no={watermark.run_no + 1}",
        )
        return ExtractWatermark(watermark.run_no + 1, cutoff)

    def run(self, cutoff: datetime) -> ExtractWatermark:
        """Export up to ``cutoff``, then save the new watermark."""
        watermark = self.export(cutoff)
        state = {"run_no": watermark.run_no, "cutoff": watermark.cutoff.isoformat()}
        self._position_file.write_text(json.dumps(state))
        return watermark

    def exported(self) -> DataFrame:
        """Read the rows of all completed runs, including the ``run_no`` partition column."""
        schema = StructType([*self._source.schema]).add("run_no", "integer")
        df = read_folder(self._source.sparkSession, self._destination, schema)
        return df.where(df.run_no <= self.position().run_no)
