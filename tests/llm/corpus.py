"""Small test corpora. All texts, IDs and sources are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that operators use for temporary columns, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "_id",
    "_CONTENT",
    "_fields",
    "_positions",
    "_stays",
    "_rewritten",
    "_salt",
]
INTERNAL_COLUMN_NAMES += [
    "line",
    "site",
    "position",
    "count",
    "rows",
    "key",
    "slice",
    "a.b`c",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in each column; empty, blank and very long texts; duplicate IDs; and duplicate rows.
    """
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\r\x0b\x0c", None),
        (4, make_random_text("long", 70_000), "b"),
        (5, "x" * 100_000, "b"),
        (6, "Ünï 📦 côdé and\x85more ÉÉ", "é"),
        (None, make_random_text("no id", 40), "a"),
        (None, make_random_text("no id either", 40), None),
        (None, None, None),
        (7, make_random_text("shared id", 30), "a"),
        (7, make_random_text("same id", 50), "b"),
        (8, make_random_text("repeated", 60), "b"),
        (8, make_random_text("repeated", 60), "b"),
        (-(2**63), make_random_text("lowest id", 25), ""),
    ]


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *output_columns]}
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    assert all(
        row[name] == "extra"
        for row in result_df.drop("text").collect()
        for name in INTERNAL_COLUMN_NAMES
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
