"""Persistent Spark catalog views that let any session query a warehouse table by name.

A view is plain SQL over exactly the files of one committed version, so readers need neither this
library nor a refresh. Each commit replaces the view definition atomically.
"""

from __future__ import annotations

import os
import re
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from loadbay.operators.rows import quoted

if TYPE_CHECKING:
    from loadbay.sinks.warehouse import Snapshot

_VIEW_NAME_PATTERN = re.compile(r"\w+(?:\.\w+)?", re.ASCII)
_OWNER_PROPERTY = "loadbay.table"


def qualify_name(spark: SparkSession, name: str) -> str:
    """Qualify ``name`` with its database, so it is session-independent and never a temp view."""
    if not _VIEW_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid name in Spark's catalog")
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def create_or_replace_view(
    spark: SparkSession, name: str, owner: str, query: str
) -> None:
    """Create or redefine the view. Raise ``ValueError`` if it exists and ``owner`` differs."""
    database, view = map(quoted, name.split("."))
    quoted_name = f"{database}.{view}"
    owner = re.sub(r"['\\]", "_", owner)
    if not spark.catalog.tableExists(quoted_name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(
            f"CREATE VIEW {quoted_name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}') AS {query}"
        )
    elif (
        dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect()).get(
            _OWNER_PROPERTY
        )
        == owner
    ):
        # CREATE OR REPLACE would drop the view first, making it briefly unavailable to readers.
        spark.sql(f"ALTER VIEW {quoted_name} AS {query}")
    else:
        raise ValueError(f"the name {name} is already in use")


def build_view_query(snapshot: Snapshot, table: str) -> str:
    """Build the SQL that reads ``table`` at this snapshot, with one scan per file layout."""
    schema = snapshot.schema(table)
    partition_col = snapshot.partition_column(table)

    def build_select(stored_cols: list[str]) -> str:
        column_exprs = {name: quoted(name) for name in stored_cols}
        if partition_col in column_exprs:
            column_exprs[partition_col] = _partition_value_sql()
        projections = (
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
        return f"SELECT {', '.join(projections)}"

    scans = [
        f"{build_select(stored_cols)} FROM parquet.{quoted(_build_path_glob(uris))}"
        for stored_cols, uris in snapshot.layouts(table)
    ]
    return " UNION ALL ".join(scans) or f"{build_select([])} WHERE false"


def _partition_value_sql() -> str:
    """Build SQL to parse the partition value from the path, as type inference reads ``007`` as 7.

    Filters on the value still prune files. It is URL-decoded twice because the partition folder
    name is escaped and the full path is then escaped again.
    """
    expression = "_metadata.file_path"
    for separator, count in ("/", -2), ("/", 1), ("=", -1):
        expression = f"substring_index({expression}, '{separator}', {count})"
    for _ in range(2):
        expression = f"url_decode(replace({expression}, '+', '%2B'))"
    return f"nullif({expression}, '__HIVE_DEFAULT_PARTITION__')"


def _build_path_glob(uris: list[str]) -> str:
    """Build a single Hadoop glob pattern that matches exactly the given URIs."""
    common_prefix = os.path.commonprefix(uris).rpartition("/")[0]
    suffixes = [uri[len(common_prefix) + 1 :] for uri in uris]
    # Hadoop first expands brace groups that contain a slash, which consumes one level of escaping.
    for _ in range(1 + any("/" in suffix for suffix in suffixes)):
        suffixes = [re.sub(r"[\\,{}\[\]*?]", r"\\\g<0>", suffix) for suffix in suffixes]
    return f"{common_prefix}/{{{','.join(suffixes)}}}"
