"""SparkSession factory with recommended settings for docglean jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

PYTHON_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# No result depends on these settings; they only affect speed, memory and disk use.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries never drop late rows, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the recommended ones."""
    builder = SparkSession.builder.appName("docglean")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_python_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few MB, unless a limit is already configured.

    Spark's default allows batches of pages or text up to 64 MB, and an executor holds several
    copies off-heap. A row larger than the limit is still sent intact. The setting is left on the
    session because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, PYTHON_BATCH_BYTES)
