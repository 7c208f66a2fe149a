"""Tests for WARC reading and writing. The corrupt archives and injected header are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from docglean.llm import warc
from docglean.llm.warc import (
    CorruptArchiveError,
    build_gzip_member,
    read_range,
    read_warc,
    write_warc,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_records(rows):
    """Yield the expected ID, size, digest, type and original ID for each ``(page_id, html)``."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    for page_id, payload in payloads:
        ids = {
            other_id for other_id, other_payload in payloads if other_payload == payload
        } - {None}
        original_id = min(ids) if ids and min(ids) != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


def archive(payloads) -> bytes:
    members = (
        build_gzip_member(n, "u", payload, None, "2024-03-01T00:00:00Z")
        for n, payload in payloads
    )
    return b"".join(members)


def page_ids(data: bytes, split: int) -> list[int]:
    file = pa.BufferReader(data)
    ranges = (
        read_range(file, offset, offset + split)
        for offset in range(0, len(data), split)
    )
    return [int(record.headers["page-id"]) for records in ranges for record in records]


def test_round_trip_preserves_pages_and_deduplicates_payloads(scattered, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(0, 60_000),
        "copy",
        "copy",
        "copy",
    ]
    rows = [
        *enumerate(texts),
        (8, "copy"),
        (None, "copy"),
        (None, "alone"),
        (-3, "one"),
    ]
    pages_df = scattered.createDataFrame(
        [(n, f"http://é/{n}", html) for n, html in rows], PAGES_SCHEMA
    )
    output_dir = tmp_path / "100% new"

    written_df = write_warc(with_clashing_columns(pages_df), str(output_dir))
    records_df = read_warc(scattered, str(output_dir), split_bytes=701)

    assert sum(count for _, count in collect_rows(written_df)) == len(rows)
    assert_same_rows(
        records_df[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ],
        reference_records(rows),
    )
    records = records_df.collect()
    payloads = {record.headers["warc-record-id"]: record.payload for record in records}
    for record in records:
        payload = payloads[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        assert (record.page_id, payload.decode()) in [
            (n, html or "") for n, html in rows
        ]
        assert record.url == f"http://é/{record.page_id}"
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_write_warc_keeps_small_duplicates_and_prevents_header_injection(
    spark, tmp_path
):
    rows = [
        (1, None, "ab"),
        (2, "u\r\nPage-ID: 9", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        f"{tmp_path}/out",
        revisit_from_bytes=3,
    )
    assert_same_rows(
        read_warc(spark, f"{tmp_path}/out")["page_id", "url", "refers_to"],
        [
            (1, None, None),
            (2, "u%0D%0APage-ID:%209", None),
            (3, "u", None),
            (4, "u", 3),
        ],
    )


@pytest.mark.parametrize("split", [1, 2, 3, 97, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    data = archive((n, random_text(n, 10 * n).encode()) for n in range(12))
    assert page_ids(data, split) == list(range(12))


def test_archive_nested_in_payload_is_not_parsed_as_records(monkeypatch):
    monkeypatch.setattr(warc, "_COMPRESSION_LEVEL", 0)
    inner = archive((99, random.Random(n).randbytes(3000)) for n in range(60))
    data = archive([(0, b"first"), (1, inner), (2, b"\x1f\x8b\x08" * 9), (3, inner)])
    assert data.count(b"\x1f\x8b\x08") > 60
    assert page_ids(data, 5000) == [0, 1, 2, 3]


@pytest.mark.parametrize("split", [500, 10**6])
def test_corrupt_archive_raises_regardless_of_split_size(split):
    data = archive((n, random_text(n, 100).encode()) for n in range(20))
    for corrupted in (
        data[:-5],
        data[:7000] + bytes(40) + data[7040:],
        gzip.compress(b"other"),
    ):
        with pytest.raises(CorruptArchiveError):
            page_ids(corrupted, split)
