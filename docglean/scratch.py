"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses an intermediate result.
"""

import atexit
import shutil
import tempfile
import time
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if necessary."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(
            configured_dir or _local_checkpoint_dir(context.master)
        )
    return context.getCheckpointDir()


def _local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="docglean-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


def materialize_to_parquet(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet and reading it back.

    Writes under the checkpoint directory, or under its subdirectory ``scratch_dir`` if given.
    A checkpoint inherits its plan's size estimate, which repeated self-joins inflate without
    limit, whereas a Parquet table's estimate comes from its file sizes.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger driver garbage collection so executors delete the shuffle files of finished steps.

    Spark only removes them after a GC in the driver JVM, which may not happen for half an hour.
    Until then, a job with several large steps keeps all their shuffle files on disk. Two
    collections are needed, with a short pause between them for Spark's ContextCleaner.
    """
    spark._jvm.System.gc()
    time.sleep(0.1)
    spark._jvm.System.gc()


class IntermediateTables:
    """Temporary storage for a computation's large intermediate tables, deleted when it finishes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_dir(spark, "steps")

    def write(self, df: DataFrame) -> DataFrame:
        """Write an intermediate result and clean up its shuffle files."""
        table = materialize_to_parquet(df, self._folder)
        clean_up_shuffle_files(self._spark)
        return table

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the final result and delete the directory of intermediate tables."""
        result = materialize_to_parquet(df)
        clean_up_shuffle_files(self._spark)
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )
        return result
