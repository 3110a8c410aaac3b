"""Deterministic per-file record sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, filter_data_records
from loadbay.operators.sequences import slice_by_position, with_sliced_window_columns
from loadbay.scratch import materialize
from loadbay.sources.landing import Landing


def sample_files(landing: Landing, feed: Feed, one_in: int, seed: int) -> DataFrame:
    """Sample one in ``one_in`` of each CSV file's data records, rounded up.

    Records with the lowest position hashes (``lot``) are selected, so the sample is independent of
    input order and partitioning. The pass that counts the records also checks whether a file has
    enough hashes below a low cutoff; if so, its other records are never shuffled.
    """
    position_hash = shiftrightunsigned(
        xxhash64(lit(seed), "file_name", "record_no"), 11
    )
    records = filter_data_records(landing.unmatched_records(), feed).withColumn(
        "lot", position_hash / 2**53
    )
    cutoff = 3 / one_in
    record_count = count("*")
    sample_size = floor((record_count + one_in - 1) / one_in)
    has_enough_candidates = count_if(col("lot") < cutoff) >= sample_size
    quotas = records.groupBy("file_name").agg(
        record_count.alias("file_records"),
        sample_size.alias("wanted"),
        when(has_enough_candidates, cutoff).otherwise(1.0).alias("cutoff"),
    )
    quotas = materialize(quotas.join(landing.csv_files(), "file_name", "semi"))

    candidates = join_lookup(records, quotas, ["file_name"]).where("lot < cutoff")
    ranked = with_sliced_window_columns(
        slice_by_position(candidates, col("lot") * col("file_records")),
        ["file_name"],
        ["lot", "record_no"],
        running_sum={"rank": "1"},
    )
    sampled = ranked.where("rank <= wanted")
    return sampled.select("file_name", "record_no", "record_text", "file_records")
