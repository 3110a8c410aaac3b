"""Queries that run the operators with production settings on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``pages`` has ``page_id``, ``url``
and ``html``; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from loadbay.llm.bottom_k import BottomKSketcher
from loadbay.llm.chat import ChatTemplate, format_conversations
from loadbay.llm.documents import null_to_empty, words
from loadbay.llm.hard_negatives import mine_hard_negatives
from loadbay.llm.language import identify_languages, train_language_models
from loadbay.llm.line_spread import remove_cross_site_lines
from loadbay.llm.mixing import mix_sources
from loadbay.llm.packing import pack_documents
from loadbay.llm.periodic_runs import collapse_periodic_runs
from loadbay.llm.pseudonyms import pseudonymize
from loadbay.llm.quality import apply_quality_rules
from loadbay.llm.sharding import assign_shards
from loadbay.llm.simhash import find_near_duplicates
from loadbay.llm.warc import index_pages, read_archives, write_archives
from loadbay.operators.sequences import add_row_numbers
from loadbay.scratch import new_scratch_folder

PSEUDONYM_KEY_CONF = "spark.loadbay.pseudonym.secret"
# Public placeholder key: anyone can reverse pseudonyms generated with it.
_DEMO_KEY = "not a secret: set your own key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize each document with the key in the session's ``PSEUDONYM_KEY_CONF`` setting."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY).encode()
    docs = read_table(spark, sf_dir, "documents")
    return pseudonymize(docs, key).select(
        "doc_id", "text", "n_identifiers", "identifiers"
    )


def cross_site_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the lines shared by five or more sources from each document."""
    cleaned = remove_cross_site_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines", "n_removed_words")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the 20% ``held_out`` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    models = train_language_models(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents and return the tokens, batch and slot of each sequence."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, then read and index them."""
    folder = new_scratch_folder(spark)
    files = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return index_pages(read_archives(folder, files)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("is_last")).distinct()
    ranked = add_row_numbers(sources, [], ["is_last", "source"], "rank")
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    grouped = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "fingerprint", "component_id")


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and with the ``following`` document's text.

    A null text is treated as empty. Rows are processed independently, so ids may be null or
    duplicated, and empty input gives an empty result. All other input columns are ignored.
    """
    sketcher = BottomKSketcher()
    text_cols = ("text", "edited", "following")
    texts = docs.select(
        "doc_id", *(null_to_empty(name).alias(name) for name in text_cols)
    )
    original, edited, following = (col("sketches")[i] for i in range(len(text_cols)))
    return texts.withColumn("sketches", sketcher.sketches(*text_cols)).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        sketcher.as_text(original).alias("fingerprint"),
        sketcher.as_text(edited).alias("edited_fingerprint"),
        sketcher.resemblance(original, edited).alias("near_edited"),
        sketcher.resemblance(original, following).alias("near_next"),
        sketcher.containment(original, edited).alias("contained_in_edited"),
        sketcher.distinct_shingles(original).alias("n_shingles"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back and return digests for a round-trip check."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed = format_conversations(turns, template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        concat_ws("", template.texts_in(formatted, col("loss_bytes"))).alias("learned"),
        length(formatted).cast("long").alias("formatted_chars"),
        size("token_ids").cast("long").alias("n_tokens"),
        size(F.filter("loss_mask", lambda in_loss: in_loss))
        .cast("long")
        .alias("n_loss_tokens"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_loss_tokens",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of its runs and collapsed text."""
    runs = col("runs")
    longest_pos = array_position(runs["length"], array_max(runs["length"])).cast("int")
    lines = transform(
        runs, lambda r: format_string("%d,%d,%d\n", r.start, r.length, r.period)
    )
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("longest", get(runs, longest_pos - 1)).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(concat_ws("", lines), 256).alias("runs_sha256"),
        sha2(concat_ws(" ", words("collapsed")), 256).alias("collapsed_sha256"),
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """For every hundredth id, mine the top five positives, each with its ten hardest negatives."""
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    text = null_to_empty("text")
    doc_metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, n_shards=16).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )
