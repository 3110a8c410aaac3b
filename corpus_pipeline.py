"""Five-stage pipeline from raw documents to training batches. Each stage reads the previous output.

Every stage takes (spark, docs, sf_dir). All but the last return the ``documents`` columns, with
``n_chars`` recomputed; other input columns are dropped, regardless of name. Every stage accepts
full texts of any length and returns an empty table for empty input. The last stage returns the
tokenized texts and their batch assignments; pad them with
``loadbay.llm.packing.build_padded_batches``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loadbay.llm.documents import WORD_PATTERN
from loadbay.llm.line_spread import remove_cross_site_lines
from loadbay.llm.mixing import mix_sources, repeat_documents
from loadbay.llm.packing import pack_documents
from loadbay.llm.quality import apply_quality_rules
from loadbay.llm.queries import cyclic_weights, read_table
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.scratch import materialize


def _select_document_columns(docs: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly boilerplate documents.

    Null and empty texts are dropped. Null sources are treated as one source, and ids may be null.
    Duplicate rows and other copies are counted once and all retained, so that the deduplication
    stage can keep one.
    """
    return _select_document_columns(
        apply_quality_rules(docs, copies_count_once=True).where("kept")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, and drop documents this leaves with no words.

    Null and empty texts pass through unchanged. Null sources are treated as one source, and ids may
    be null. Duplicate rows and other copies count toward a single source and are all retained.
    """
    is_emptied = (col("n_removed_lines") > 0) & ~col("text").rlike(WORD_PATTERN)
    return _select_document_columns(
        remove_cross_site_lines(docs, copies_count_once=True).where(~is_emptied)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates.

    Null and empty texts form one group. Null ids sort last, ties on id are broken by a hash of the
    text, and duplicate rows are reduced to one.
    """
    return _select_document_columns(
        drop_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning each zero to three times.

    Null and empty texts are never sampled. The null source sorts last, and ids may be null.
    Duplicate rows are sampled independently.
    """
    return _select_document_columns(
        repeat_documents(mix_sources(docs, cyclic_weights(docs)))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token id sequences and assign each a length bucket, batch and slot.

    A null or empty text yields one row with no tokens and no batch. Ids may be null, and duplicate
    rows are packed independently.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
