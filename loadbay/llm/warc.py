"""Write web pages to WARC archives and read them back, tolerating corrupt files."""

import base64
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, sha1, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.documents import null_to_empty
from loadbay.llm.warc_records import (
    CorruptRange,
    Record,
    compress_record,
    recover_records,
)
from loadbay.operators.joins import join_lookup_with_counts, join_lookup
from loadbay.operators.rows import get_shuffle_partitions
from loadbay.scratch import materialize, get_work_folder
from loadbay.storage import Location, WorkFolders

_ENTRY_SCHEMA = (
    "file_name string, offset long, length long, fault string, record_type string, "
    "record_id string, refers_to_record string, url string, page_id long, payload binary"
)
_FILE_SCHEMA = "file_name string, size_bytes long, n_records long"
# Standard WARC profile for a revisit record whose payload is already archived.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_BATCH, _ROWS_PER_STEP = 2**23, 256


def write_archives(
    pages: DataFrame,
    folder: Location | str,
    *,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new shared folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Each task stages one ``.warc.gz`` file
    and moves it into place when complete, so a failed task leaves no partial output and a retry
    overwrites its file. Returns the materialized file list (``file_name``, ``size_bytes``,
    ``n_records``).

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null ids sort lowest.
    Rows tied for the largest id are all written as responses. Other columns are ignored. Empty
    input produces no files.
    """
    folder = Location.of(folder)
    if folder.entries():
        raise FileExistsError(f"{folder.uri} is not empty")
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = isnotnull("original") & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    records = join_lookup_with_counts(
        hashed_df, materialize(originals), ["digest"], "copies", "left"
    ).select(
        "page_id",
        "url",
        "digest",
        length("payload").alias("size"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with WorkFolders() as work_folders:
        staging_folder = work_folders.new(
            get_work_folder(pages.sparkSession, folder), "drafts-"
        )
        write = partial(
            _write_partition, folder, staging_folder, date, compression_level
        )
        return materialize(records.mapInArrow(write, _FILE_SCHEMA))


def read_archives(folder: Location | str, files: DataFrame) -> DataFrame:
    """Read the archives in ``file_name``, as returned by ``write_archives`` or ``list_files``.

    Returns one row per valid record and one per quarantined corrupt range, each with its
    ``file_name``, byte ``offset`` and ``length``. Corrupt ranges are also logged, and their
    ``fault`` describes the first failed check. Records have ``record_type``, ``record_id``,
    ``refers_to_record``, ``url``, ``page_id`` and ``payload`` (the block without HTTP headers).
    An empty file produces no rows.

    Each task streams one file at a time and buffers a few megabytes, or one larger record, even
    if the file was compressed as a whole. Records of about 2 GiB or more are reported as corrupt.
    """
    file_names = files.select("file_name").repartition(
        4 * get_shuffle_partitions(files), "file_name"
    )
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    return file_names.mapInArrow(
        partial(_read, Location.of(folder), schema), _ENTRY_SCHEMA
    )


def index_pages(entries: DataFrame) -> DataFrame:
    """Return one index row per response or revisit in the output of ``read_archives``.

    Adds ``payload_bytes`` and the SHA-1 ``payload_digest``, both computed from the payload as read,
    and ``refers_to``, the id of the page whose payload a revisit shares. All three are null for a
    revisit whose response is missing.
    """
    index = materialize(
        entries.where("record_type IN ('response', 'revisit')")
        .withColumn("payload_bytes", length("payload").cast("long"))
        .withColumn("payload_digest", sha1("payload"))
        .drop("payload", "fault")
    )
    responses = index.where("record_type = 'response'")
    payloads = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("payload_digest").alias("payload_digest"),
    )
    revisits = index.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_lookup(revisits, payloads, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_partition(
    folder: Location,
    drafts: Location,
    date: str,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
        for row in batch.slice(start, _ROWS_PER_STEP).to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():05}.warc.gz"
    staging_file, count = drafts / uuid.uuid4().hex, 0
    with staging_file.create(_BYTES_PER_BATCH) as out:
        for count, row in enumerate(chain([first_row], rows), 1):
            out.write(_build_gzip_member(row, date, level))
        size = out.tell()
    staging_file.move_to(folder / file_name)
    yield pa.record_batch(
        {"file_name": [file_name], "size_bytes": [size], "n_records": [count]}
    )


def _build_gzip_member(row: dict, date: str, level: int) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(row, row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["digest"], date),
            "WARC-Refers-To-Target-URI": _uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return compress_record(
        fields, _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b""), level
    )


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {_uri(page['url'])} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def _read(
    folder: Location, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for file_name in (
        name for batch in batches for name in batch["file_name"].to_pylist()
    ):
        with (folder / file_name).open() as file:
            for entry in recover_records(file):
                rows.append(_entry_to_row(file_name, entry))
                if (
                    batch_bytes := batch_bytes
                    + len(rows[-1].get("payload", b""))
                    + 1_000
                ) > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _entry_to_row(file_name: str, entry: Record | CorruptRange) -> dict:
    position = {"file_name": file_name, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        logging.getLogger(__name__).warning("quarantined in %s: %s", file_name, entry)
        return position | {"fault": entry.fault}
    fields = entry.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("page-id", "")
    return position | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if _is_long(page_id) else None,
        "payload": entry.block.partition(b"\r\n\r\n")[2] if is_http else entry.block,
    }


def _is_long(text: str) -> bool:
    return bool(re.fullmatch("-?[0-9]{1,19}", text)) and -(2**63) <= int(text) < 2**63
