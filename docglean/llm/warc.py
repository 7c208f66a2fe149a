"""Write pages as WARC 1.1 archives, and read archives of any size in parallel.

An archive is an unindexed sequence of gzip members with one record each. The reader splits it into
byte ranges. Each task scans its range for the gzip magic bytes, syncs to the first candidate that
decodes to WARC records, and reads every record that starts in the range, even if it ends outside.
"""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docglean.llm.batches import SLICE_BYTES, split_batch
from docglean.llm.columns import content_key, hint_shuffle_join, text_or_empty
from docglean.scratch import materialize_to_parquet
from docglean.sources.paths import HadoopPath, arrow_location

SPLIT_BYTES = 4 * 1024 * 1024
RECORD_SCHEMA = """
    path string, offset long, record_type string, url string, page_id long, refers_to long,
    payload_bytes long, payload_digest string, payload binary, headers map<string, string>"""

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 16 * 1024
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing a WARC record."""


class Record(NamedTuple):
    """A WARC record with the byte offsets of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame, output_dir: str, revisit_from_bytes: int = 0
) -> DataFrame:
    """Write one record per page to a new ``output_dir``; return ``path`` and ``records`` per file.

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the lowest ``page_id`` becomes a response
    record and the rest become revisit records. Rows tied for the lowest id are all responses, and
    null ids sort last. A null ``url`` omits the target URI header, and whitespace and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces a
    directory with no archives.
    """
    target = HadoopPath(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{target.uri} exists already.")
    uri = target.uri
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty("html").cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("key", content_key("payload"))
    originals = materialize_to_parquet(
        df.where(F.octet_length("payload") >= revisit_from_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = df.join(hint_shuffle_join(originals), "key", "left").selectExpr(
        "page_id", "url", "payload", "nullif(original, page_id) AS original"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for part in split_batch(batch)
            for page in part.to_pylist()
        )
        if (first_page := next(pages, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        fs, root = arrow_location(uri)
        # Write to a temporary file and rename when done, so failed or duplicate attempts are safe.
        temp_path = f"{root}/_{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as out:
            for count, page in enumerate(itertools.chain([first_page], pages), 1):
                out.write(build_gzip_member(date=date, **page))
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{uri}/{name}"], "records": [count]})

    target.touch("_STARTED")
    archives = materialize_to_parquet(
        records.mapInArrow(write_partition, "path string, records long")
    )
    target.touch("_SUCCESS")
    return archives


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    For responses, ``payload`` is the HTTP body, and its size and base32 SHA-1 are recomputed.
    Revisits have no payload and report the size and digest from their headers. Corrupt data raises
    :class:`CorruptArchiveError`; records are never silently skipped.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select("path", F.explode(starts).alias("start"))
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, file_path = arrow_location(split["path"])
            with fs.open_input_file(file_path) as file:
                records = read_range(file, split["start"], split["start"] + split_bytes)
                for chunk in _batch_by_size(records, SLICE_BYTES):
                    rows = [(split["path"], *_describe(record)) for record in chunk]
                    yield pa.record_batch([*map(list, zip(*rows))], schema=arrow_schema)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(num_partitions, "path", "start").mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def build_gzip_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a gzipped response record, or a revisit record if ``original`` is set."""
    digest = _digest(payload)
    is_revisit = original is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, original, digest)
        headers["Refers-To-Page-ID"] = original
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _format_headers("WARC/1.1", headers) + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)


def read_range(file: pa.NativeFile, start: int, stop: int) -> Iterator[Record]:
    """Yield the records whose gzip members start in the byte range ``[start, stop)``."""
    boundaries = (
        offset
        for offset in _find_magic(file, start, stop)
        if _is_member_boundary(file, offset)
    )
    first_offset = next(boundaries, None) if start else 0
    if first_offset is None:
        return
    for record in _iter_records(file, first_offset):
        if record.start >= stop:
            # If corruption follows this boundary, the next split would skip it as a false positive.
            if not _is_member_boundary(file, record.start):
                raise CorruptArchiveError(
                    f"The archive is damaged soon after byte {record.start}."
                )
            return
        yield record


def _find_magic(file: pa.NativeFile, start: int, stop: int) -> Iterator[int]:
    for offset in range(start, min(stop, file.size()), _READ_BYTES):
        chunk = file.read_at(
            min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1, offset
        )
        yield from (offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk))


def _is_member_boundary(file: pa.NativeFile, start: int) -> bool:
    """Return whether a top-level gzip member begins at ``start``.

    One valid record is not enough, since a payload may be a nested archive that deflate stored
    uncompressed. However, a sequence of nested members fails to parse past the stored block's end.
    """
    try:
        for record in _iter_records(file, start):
            if record.end - start > _STORED_BLOCK_BYTES:
                break
    except CorruptArchiveError:
        return False
    return True


def _iter_records(file: pa.NativeFile, start: int) -> Iterator[Record]:
    """Yield the records in consecutive gzip members from ``start`` to the end of the file."""
    size, position, buffer = file.size(), start, b""
    while start < size:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = []
        while not decompressor.eof:
            if not buffer:
                if position >= size:
                    raise CorruptArchiveError(f"The member at byte {start} is cut off.")
                buffer = file.read_at(_READ_BYTES, position)
                position += len(buffer)
            try:
                parts.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"There is no gzip member at byte {start}."
                ) from error
            buffer = decompressor.unused_data
        end = position - len(buffer)
        yield _parse_record(start, end, b"".join(parts))
        start = end


def _parse_record(start: int, end: int, content: bytes) -> Record:
    if _VERSION_LINE.match(content) and content.endswith(_BLANK_LINE):
        headers, body = _parse_message(content)
        block = body[: -len(_BLANK_LINE)]
        if "warc-type" in headers and _parse_int(headers.get("content-length")) == len(
            block
        ):
            return Record(start, end, headers, block)
    raise CorruptArchiveError(f"The member at byte {start} is not one WARC record.")


def _describe(record: Record) -> tuple:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_message(record.block)
    if headers["warc-type"] == "revisit":
        declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        payload_fields = (
            _parse_int(http_headers.get("content-length")),
            declared_digest or None,
            None,
        )
    else:
        payload_fields = len(payload), _digest(payload), payload
    ids = (_parse_int(headers.get(name)) for name in ("page-id", "refers-to-page-id"))
    record_type = headers["warc-type"]
    url = headers.get("warc-target-uri")
    return record.start, record_type, url, *ids, *payload_fields, headers


def _batch_by_size(
    records: Iterable[Record], limit_bytes: int
) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record.block)) >= limit_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"
