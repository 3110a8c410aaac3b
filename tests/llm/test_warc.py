"""WARC round-trip and recovery tests, using synthetic pages and deliberately corrupted files."""

import gzip
import hashlib
import random
import tracemalloc
import zlib

import pyarrow as pa
import pytest

from loadbay.llm import queries, warc_records
from loadbay.llm.warc_records import (
    CorruptRange,
    Record,
    compress_record,
    recover_records,
)
from tests.llm.corpus import make_random_text

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
BLOCKS = [
    make_random_text(n, 40 * n).encode() + b"\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for n in range(6)
]


def compute_expected_index(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {}
    for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None):
        max_id_by_payload[payload] = page_id
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 1_000 and max_id_by_payload.get(payload) != page_id
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def extract_gzip_members(is_gzipped, blocks=BLOCKS):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    members = [compress_record(headers, block, 6) for block in blocks]
    return members if is_gzipped else list(map(gzip.decompress, members))


def read(content):
    entries = list(recover_records(pa.BufferReader(bytes(content))))
    end_offsets = [0, *(entry.offset + entry.length for entry in entries)]
    assert [entry.offset for entry in entries] == end_offsets[:-1] and end_offsets[
        -1
    ] == len(content)
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, CorruptRange)]


@pytest.mark.parametrize("is_gzipped", [True, False])
def test_corrupt_record_does_not_affect_other_records(monkeypatch, is_gzipped):
    monkeypatch.setattr(warc_records, "_READ", 64)
    rng = random.Random(7)
    valid_members = extract_gzip_members(is_gzipped)
    assert read(b"".join(valid_members)) == (BLOCKS, [])
    for _ in range(400):
        corrupt_idx = rng.randrange(len(valid_members))
        member = valid_members[corrupt_idx]
        byte_offset = rng.randrange(
            len(valid_members[corrupt_idx]) - 30, len(valid_members[corrupt_idx])
        )
        corrupt_member = rng.choice(
            [
                member[: rng.randrange(1, len(member) - 4)],
                member[rng.randrange(1, len(member)) :],
                member[:byte_offset]
                + bytes([member[byte_offset] ^ 0x55])
                + member[byte_offset + 1 :],
                rng.randbytes(300),
            ]
        )
        blocks, (corrupt_range,) = read(
            b"".join(
                [
                    *valid_members[:corrupt_idx],
                    corrupt_member,
                    *valid_members[corrupt_idx + 1 :],
                ]
            )
        )
        assert blocks == BLOCKS[:corrupt_idx] + BLOCKS[corrupt_idx + 1 :]
        assert (corrupt_range.offset, corrupt_range.length) == (
            sum(map(len, valid_members[:corrupt_idx])),
            len(corrupt_member),
        )


def test_reads_single_member_gzip_and_empty_file():
    entries = recover_records(
        pa.BufferReader(gzip.compress(b"".join(extract_gzip_members(False))))
    )
    assert [entry.block for entry in entries] == BLOCKS
    assert read(b"") == ([], [])


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_all_complete_records_from_truncated_single_member_gzip(level):
    blocks = [make_random_text(n, 30).encode() for n in range(1_000)]
    records = extract_gzip_members(False, blocks)
    compressed = gzip.compress(b"".join(records), level)
    for truncated_size in (
        len(compressed) - 3,
        len(compressed) - 10,
        len(compressed) // 2,
        700,
    ):
        decompressed = zlib.decompressobj(31).decompress(compressed[:truncated_size])
        complete_blocks = blocks[: len(decompressed) // len(records[0])]
        recovered_blocks, (corrupt_range,) = read(compressed[:truncated_size])
        assert (
            complete_blocks
            and recovered_blocks == complete_blocks
            and corrupt_range.fault == "gzip member is cut off"
        )
        assert (
            read(compressed[:truncated_size] + b"".join(extract_gzip_members(True)))[0]
            == complete_blocks + BLOCKS
        )


def test_reads_gzip_member_over_one_gib_in_bounded_memory():
    (record,) = extract_gzip_members(False, [bytes(2**20)])
    record = record.replace(b"WARC-Block-Digest", b"Unchecked")
    bad_length_record = record.replace(
        b"Content-Length: 1048576", b"Content-Length: 99999999"
    )
    compressor = zlib.compressobj(1, wbits=31)
    compressed = b"".join(
        [
            *map(compressor.compress, [bad_length_record, *[record] * 1_030]),
            compressor.flush(),
        ]
    )
    tracemalloc.start()
    entry_types = [
        type(entry) for entry in recover_records(pa.BufferReader(compressed))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [CorruptRange, *[Record] * 1_030] and peak_bytes < 2**25


def test_ignores_records_nested_in_rejected_record(monkeypatch):
    inner_record, last_record = extract_gzip_members(False)[:2]
    (outer_record,) = extract_gzip_members(False, [b"an archive: " + inner_record * 9])
    recovered_blocks, (corrupt_range,) = read(
        outer_record.replace(b"an archive", b"an archiv3") + last_record
    )
    assert recovered_blocks == BLOCKS[1:2] and (
        corrupt_range.length,
        "digest" in corrupt_range.fault,
    ) == (len(outer_record), True)
    monkeypatch.setattr(warc_records, "_MAX_RECORD_BYTES", 1_000)
    assert read(outer_record + last_record) == (
        recovered_blocks,
        [CorruptRange(0, len(outer_record), "record is too large for one value")],
    )
