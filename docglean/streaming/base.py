"""Base class for streams, providing the file source, exactly-once batch writes and backfills."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docglean.operators.sets import union_all
from docglean.scratch import new_scratch_dir
from docglean.session import limit_python_batches
from docglean.sources.paths import HadoopPath
from docglean.sources.store import KeyedTable, StoredTable
from docglean.sources.tables import ROW_KEYS, SCHEMAS, read_table

BACKFILL_BATCHES = 3
FILES_PER_BATCH = 1_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"


class TableStream(ABC):
    """Streams an input table's Parquet files as they arrive, and maintains tables in a directory.

    Spark checkpoints each micro-batch's file list in ``<folder>/progress`` and replays the
    unfinished batch after a restart. Writes are idempotent: each has a load ID derived from its
    batch, and tables skip loads they have already committed, so no data is lost or duplicated.
    """

    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_dir(spark, "stream")

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including stateful ones."""
        return rows

    @abstractmethod
    def write(self, batch: DataFrame, load: str) -> None:
        """Write one transformed micro-batch to the tables, using ``load`` as the load ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stream's current result."""

    def table(self, name: str, schema: str) -> StoredTable:
        """Return a table in the stream's directory for appends."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        """Return a keyed table in the stream's directory for upserts."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def store_updates(self, table: KeyedTable, updates: DataFrame, load: str) -> None:
        """Upsert the output of a streaming aggregation into ``table``.

        A replayed batch is not written again, but must still be evaluated to update the state store.
        """
        if table.has_load(load):
            updates.write.format("noop").mode("append").save()
        table.merge(updates, load)

    def start(
        self,
        paths: str | Sequence[str],
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing new files in ``paths``, once or at an interval such as ``5 minutes``."""
        limit_python_batches(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        rows = union_all(
            map(reader.parquet, [paths] if isinstance(paths, str) else paths)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(rows)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, data_dir: str, landing_dir: str | None = None) -> DataFrame:
        """Process the new files in ``landing_dir``, or else the input table, and return the result.

        Directories and crawl logs are streamed in place. A table is backfilled in a few large
        batches, so that an interruption loses only part of the work.
        """
        staging = self.table("landing", SCHEMAS[self.source])
        if landing_dir:
            query = self.start([landing_dir, _committed_versions_glob(staging)])
        else:
            input_path = f"{data_dir}/{self.source}.parquet"
            crawl_log = StoredTable(self.spark, f"{data_dir}/{self.source}")
            num_files = len(read_table(self.spark, data_dir, self.source).inputFiles())
            if not HadoopPath(self.spark, input_path).is_folder():
                self._land_new_rows(input_path, staging)
                input_path = _committed_versions_glob(staging)
                num_files = num_files + len(staging.read().inputFiles())
            files_per_batch = max(1, math.ceil(num_files / BACKFILL_BATCHES))
            query = self.start(
                [input_path, _committed_versions_glob(crawl_log)], files_per_batch
            )
        query.awaitTermination()
        return self.read()

    def _land_new_rows(self, input_path: str, staging: StoredTable) -> None:
        """Stage the rows added to a single-file table since the last run as new files.

        The file source reads a whole file in one batch and never rereads it, even if it is replaced.
        """
        path = HadoopPath(self.spark, input_path)
        if path.exists():
            rows = self.spark.read.schema(staging.schema).parquet(input_path)
            new_rows = rows.join(staging.read(), ROW_KEYS[self.source], "left_anti")
            num_partitions = (
                BACKFILL_BATCHES * self.spark.sparkContext.defaultParallelism
            )
            staging.append(new_rows.repartition(num_partitions), load=path.stamp())

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful stream's batches use a cloned session with adaptive query execution disabled.
        # A union inherits the session of its left side, which restores AQE skew handling.
        empty_batch = self.spark.createDataFrame([], batch.schema).limit(0)
        self.write(empty_batch.union(batch), f"batch-{batch_id}")


def _committed_versions_glob(table: StoredTable) -> str:
    """Return a glob matching the table's current data directories, excluding uncommitted writes."""
    version_names = [version.name for version in table.versions.current()] or ["none"]
    return f"{table.versions.path}/{{{','.join(version_names)}}}"
