"""Whole-file I/O for archived pages, tab-separated reports and output documents.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, both of which occur
in archived pages, and its sinks cannot set output file names. These functions instead list, read
and write files on the executors, using Arrow's file systems.
"""

import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docglean.sources.paths import HadoopPath, arrow_location
from docglean.sources.store import Version, VersionedFolder

_FILES_PER_BATCH = 64
_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """List the files ``depth`` directory levels below ``folder``, without reading them.

    Returns ``path`` (relative to ``folder``), ``file_name``, ``size_bytes`` and ``modified_at``.
    The directories at each level are listed in parallel.
    """
    root = HadoopPath(spark, folder).uri

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_location(root)

        def to_record(info: pyarrow.fs.FileInfo) -> dict:
            path = info.path.removeprefix(base).lstrip("/")
            return dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (path, not info.is_file, info.size, info.mtime),
                )
            )

        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = fs.get_file_info(pyarrow.fs.FileSelector(f"{base}/{path}"))
            for start in range(0, len(file_infos), _NAMES_PER_BATCH):
                records = map(to_record, file_infos[start : start + _NAMES_PER_BATCH])
                yield pa.RecordBatch.from_pylist(list(records), _LISTING_SCHEMA)

    paths = spark.sql("SELECT '' AS path, true AS is_folder")
    for _ in range(depth + 1):
        paths = paths.where("is_folder").mapInArrow(
            list_folders, from_arrow_schema(_LISTING_SCHEMA)
        )
        paths = paths.repartition(spark.sparkContext.defaultParallelism, "path")
    return paths.where("NOT is_folder").select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def read_files(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """Return the rows of :func:`list_files` with each file's full binary ``content``."""
    root = HadoopPath(spark, folder).uri

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_location(root)

        def read_bytes(path: str) -> bytes:
            with fs.open_input_file(f"{base}/{path}") as stream:
                return stream.read()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    map(read_bytes, chunk["path"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("content", contents)

    listing = list_files(spark, folder, depth)
    return listing.mapInArrow(
        read_contents, f"{listing.schema.toDDL()}, content binary"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``<folder>/<path>``.

    Each file is written under a temporary name and then renamed, so a retried or speculative task
    never leaves a partial file at the final path.
    """
    root = HadoopPath(files.sparkSession, folder).uri

    def write_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_location(root)
        create_folder = cache(fs.create_dir)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"The path {path!r} leads out of the folder.")
                parent = f"{base}/{path}".rpartition("/")[0]
                temp_path = f"{parent}/.unfinished-{uuid.uuid4().hex}"
                create_folder(parent)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content)
                fs.move(temp_path, f"{base}/{path}")
            yield batch.select(["path"])

    contents = files.selectExpr("path", "CAST(content AS binary) AS content")
    contents.mapInArrow(write_contents, "path string").write.format("noop").mode(
        "append"
    ).save()


def publish_documents(documents: DataFrame, folder: str) -> str:
    """Write ``path`` and ``content`` rows as the next version of ``folder``; return its path."""

    def write(version: Version) -> None:
        write_files(documents, version.path)

    return VersionedFolder(documents.sparkSession, folder).commit(write).path
