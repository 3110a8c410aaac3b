"""Detect duplicate files, near-duplicate files, and files that share order lines."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import join_lookup
from loadbay.operators.records import Feed, filter_data_records, get_well_formed_rows
from loadbay.operators.rows import get_shuffle_partitions
from loadbay.operators.sequences import slice_by_position, with_sliced_window_columns
from loadbay.scratch import materialize
from loadbay.sources.landing import Landing

# MinHash LSH: two files with Jaccard similarity 0.7 match in some band with probability 0.9986.
_BANDS, _HASHES_PER_BAND = 24, 4
# A similarity estimated from n sampled texts has a standard error of at most 0.5 / sqrt(n).
_STANDARD_ERRORS = 4.5


def identical_files(landing: Landing, feed: Feed) -> DataFrame:
    """Find files with identical data records in the same order and map each to the earliest copy.

    An order-independent checksum rules out nearly all files without shuffling records. Only the
    remaining candidates have their records numbered to compute an order-dependent digest.
    """
    checksums = (
        filter_data_records(landing.unmatched_records(), feed)
        .groupBy("file_name")
        .agg(F.sum(xxhash64("record_text").cast("decimal(20,0)")).alias("checksum"))
    )
    files = materialize(landing.csv_files().join(checksums, "file_name"))
    duplicate_checksums = (
        files.groupBy("checksum").count().where("count > 1").select("checksum")
    )
    candidates = join_lookup(files, duplicate_checksums, ["checksum"], "semi")

    record_hashes = filter_data_records(landing.records(candidates), feed).select(
        "file_name", "record_no", sha2("record_text", 256).alias("text")
    )
    numbered = with_sliced_window_columns(
        slice_by_position(record_hashes, col("record_no")),
        ["file_name"],
        ["record_no"],
        running_sum={"place": "1"},
    )
    digests = (
        numbered.withColumn("placed", sha2(concat_ws(":", "place", "text"), 256))
        .groupBy("file_name")
        .agg(
            count("*").alias("data_records"),
            _xor_digests(col("placed")).alias("digest"),
        )
    )
    digests = materialize(
        digests.join(files.select("file_name", "last_modified"), "file_name")
    )
    groups = digests.groupBy("digest").agg(
        F.min(struct("last_modified", "file_name"))["file_name"].alias("original"),
        count("*").alias("group_size"),
    )
    duplicates = join_lookup(digests, groups.where("group_size > 1"), ["digest"])
    return duplicates.select("file_name", "original", "group_size", "data_records")


def _xor_digests(hex_digest: Column) -> Column:
    """Aggregate the first 240 bits of each row's digest with XOR."""
    words = (
        conv(hex_digest.substr(1 + 15 * i, 15), 16, 10).cast("bigint") for i in range(4)
    )
    return concat_ws(":", *map(bit_xor, words))


def overlapping_files(
    landing: Landing,
    feed: Feed,
    threshold: float = 0.7,
    sample_texts: int | None = 2_048,
) -> DataFrame:
    """Find file pairs whose sets of record texts have a Jaccard similarity of at least ``threshold``.

    Files with equal sets are deduplicated before comparison. MinHash LSH generates the candidate
    pairs and may miss a few. Files with up to ``sample_texts`` distinct texts are compared exactly.
    Larger files are compared using samples of that size, and in full only if the estimate is too
    close to the threshold to decide. With ``sample_texts=None``, every similarity is exact.
    """
    minhashes = [
        f"min(xxhash64({seed}, text))" for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = [
        f"xxhash64({band}, {', '.join(minhashes[band::_BANDS])})"
        for band in range(_BANDS)
    ]
    signatures = (
        _get_distinct_record_texts(landing.unmatched_records(), feed)
        .groupBy("file_name")
        .agg(
            count("*").alias("size"),
            expr("concat_ws(':', bit_xor(text), bit_xor(xxhash64(text))) AS content"),
            expr(f"array({', '.join(bands)}) AS bands"),
        )
    )
    signatures = materialize(signatures.join(landing.csv_files(), "file_name", "semi"))
    distinct_signatures = signatures.groupBy("content", "size", "bands").agg(
        F.min("file_name").alias("file_name"), count("*").alias("files")
    )

    candidate_pairs = materialize(_find_candidate_pairs(distinct_signatures, threshold))
    if sample_texts is None:
        scored_pairs = _compute_exact_similarity(landing, feed, candidate_pairs)
    else:
        estimates = materialize(
            _estimate_pair_similarity(landing, feed, candidate_pairs, sample_texts)
        )
        is_sampled = greatest("size_a", "size_b") > sample_texts
        error_margin = _STANDARD_ERRORS * 0.5 / math.sqrt(sample_texts)
        is_borderline = isnull("similarity") | (
            F.abs(col("similarity") - threshold) < error_margin
        )
        needs_exact_check = is_sampled & is_borderline
        scored_pairs = estimates.where(~needs_exact_check).select(
            "content_a", "content_b", "similarity"
        )
        if not (borderline_pairs := estimates.where(needs_exact_check)).isEmpty():
            scored_pairs = scored_pairs.unionByName(
                _compute_exact_similarity(landing, feed, borderline_pairs)
            )
    similar_pairs = scored_pairs.where(col("similarity") >= threshold)
    duplicate_pairs = distinct_signatures.where("files > 1").selectExpr(
        "content AS content_a", "content AS content_b", "1D AS similarity"
    )
    return _expand_to_file_pairs(
        materialize(similar_pairs.unionByName(duplicate_pairs)), signatures
    )


def _expand_to_file_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Expand content hash pairs to file pairs, repartitioning to avoid skew from many duplicates."""
    files_by_content = signatures.select("content", "file_name")
    with_file_a = join_lookup(
        files_by_content.toDF("content_a", "file_a"), pairs, ["content_a"]
    )
    with_file_a = with_file_a.repartition(get_shuffle_partitions(with_file_a), "file_a")
    file_pairs = join_lookup(
        with_file_a, files_by_content.toDF("content_b", "file_b"), ["content_b"]
    )
    return file_pairs.where("content_a != content_b OR file_a < file_b").select(
        least("file_a", "file_b").alias("file_a"),
        greatest("file_a", "file_b").alias("file_b"),
        "similarity",
    )


def _get_distinct_record_texts(records: DataFrame, feed: Feed) -> DataFrame:
    record_hashes = filter_data_records(records, feed).select(
        "file_name", xxhash64("record_text").alias("text")
    )
    return record_hashes.distinct()


def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    def explode_bands(suffix: str) -> DataFrame:
        return signatures.selectExpr(
            "explode(bands) AS band",
            f"file_name AS file_{suffix}",
            f"content AS content_{suffix}",
            f"size AS size_{suffix}",
        )

    is_similar_size = (
        least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    )
    pairs = join_lookup(explode_bands("a"), explode_bands("b"), ["band"]).drop("band")
    return pairs.where((col("file_a") < col("file_b")) & is_similar_size).distinct()


def _get_paired_files(pairs: DataFrame) -> DataFrame:
    sides = (pairs.select(f"file_{side}", f"size_{side}") for side in "ab")
    return DataFrame.union(*sides).toDF("file_name", "size").distinct()


def _read_file_records(landing: Landing, files: DataFrame) -> DataFrame:
    return landing.records(landing.csv_files().join(files, "file_name", "semi"))


def _estimate_pair_similarity(
    landing: Landing, feed: Feed, pairs: DataFrame, sample_texts: int
) -> DataFrame:
    """Add an estimated ``similarity``, reading each file once regardless of its number of pairs.

    A file's sample holds the texts whose hashes fall below a cutoff inversely proportional to its
    size. Each pair is compared at the larger file's cutoff, below which both samples are complete.
    """

    def is_in_sample(text_hash: Column, size: Column) -> Column:
        return shiftrightunsigned(text_hash, 11) / 2.0**53 * size <= sample_texts

    files = materialize(_get_paired_files(pairs))
    records = filter_data_records(_read_file_records(landing, files), feed)
    record_hashes = records.select("file_name", xxhash64("record_text").alias("text"))
    sampled = join_lookup(record_hashes, files, ["file_name"]).where(
        is_in_sample(col("text"), col("size"))
    )
    samples = materialize(
        sampled.groupBy("file_name").agg(collect_set("text")).toDF("file", "set")
    )

    pair_samples = join_lookup(pairs, samples.toDF("file_a", "sample_a"), ["file_a"])
    pair_samples = join_lookup(
        pair_samples, samples.toDF("file_b", "sample_b"), ["file_b"]
    )
    max_size = greatest("size_a", "size_b")
    a, b = (
        F.filter(f"sample_{side}", lambda text_hash: is_in_sample(text_hash, max_size))
        for side in "ab"
    )
    similarity = try_divide(F.size(array_intersect(a, b)), F.size(array_union(a, b)))
    return pair_samples.select(*pairs.columns, similarity.alias("similarity"))


def _compute_exact_similarity(
    landing: Landing, feed: Feed, pairs: DataFrame
) -> DataFrame:
    record_hashes = _get_distinct_record_texts(
        _read_file_records(landing, _get_paired_files(pairs)), feed
    )
    hashes_a = join_lookup(record_hashes.toDF("file_a", "text"), pairs, ["file_a"])
    intersection = hashes_a.join(
        record_hashes.toDF("file_b", "text"), ["file_b", "text"], "semi"
    )
    return (
        intersection.groupBy("content_a", "content_b", "size_a", "size_b")
        .count()
        .selectExpr(
            "content_a", "content_b", "count / (size_a + size_b - count) AS similarity"
        )
    )


def cluster_files_by_shared_key(
    landing: Landing, feed: Feed, key_columns: list[str]
) -> DataFrame:
    """Cluster the CSV files that share a value of ``key_columns``, directly or transitively.

    Each file gets an edge only to the first file with that value, so the edge count grows linearly
    rather than quadratically with the number of files.
    """
    rows = get_well_formed_rows(landing.records(), feed.without_dates())
    file_keys = materialize(rows.select(*key_columns, "file_name").dropna().distinct())
    first_files = file_keys.groupBy(*key_columns).agg(
        F.min("file_name").alias("a"), count("*").alias("files")
    )
    edges = join_lookup(file_keys, first_files.where("files > 1"), key_columns)
    components = connected_components(edges.select("a", col("file_name").alias("b")))

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    file_groups = join_lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "file_name"
    )
    return (
        landing.csv_files()
        .join(file_groups, "file_name", "left")
        .select(
            "file_name",
            coalesce("group_name", "file_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
