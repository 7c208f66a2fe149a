"""Utilities for partitioning input and splitting it into batches."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SORT = 500_000
_MIN_GROUPS_PER_SORT = 16
_LAYOUT_COARSENESS = 16
_ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def repartition_small_scan(
    rows: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Hash-partition ``rows`` across all cores if the scan would leave at least half of them idle.

    Text compresses well, so a file with only a few splits can take minutes to parse. A large input
    has enough splits and is not shuffled. Pass the underlying ``scan`` if ``rows`` is not a plain
    scan, because counting the partitions of a join or an aggregate would execute it.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows if 2 * num_splits > num_cores else rows.repartition(num_cores, *keys)


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return a partition count that bounds rows per sort task, or None if one per core suffices.

    Spark sizes partitions by compressed bytes and never exceeds the configured count, so rows per
    task grow without bound when the data compresses well or is exploded from nested arrays.
    """
    num_partitions = math.ceil(rows / ROWS_PER_SORT)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` for a downstream step. A None count defers to Spark."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def is_skewed_group(rows: Column) -> Column:
    """Check whether a group with this row count would cause skew if kept in one partition."""
    return rows > ROWS_PER_SORT // _MIN_GROUPS_PER_SORT


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle for inputs co-partitioned on a subset of join keys."""
    previous_value = spark.conf.get(_ALL_JOIN_KEYS_SETTING, None)
    spark.conf.set(_ALL_JOIN_KEYS_SETTING, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ALL_JOIN_KEYS_SETTING)
        else:
            spark.conf.set(_ALL_JOIN_KEYS_SETTING, previous_value)


def split_into_batches(
    log: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into time ranges with similar row counts, to merge a backlog incrementally.

    The time column is compared with literals so that predicate pushdown can skip other batches.
    """
    quantiles = [i / num_batches for i in range(num_batches)]
    (start_times,) = log.agg(
        F.percentile_approx(F.unix_micros(time_col), quantiles)
    ).first()
    batches, remaining = [], log
    for boundary_micros in sorted(set((start_times or [])[1:])):
        upper_bound = F.timestamp_micros(F.lit(boundary_micros))
        batches.append(remaining.filter(F.col(time_col) <= upper_bound))
        remaining = log.filter(F.col(time_col) > upper_bound)
    return [*batches, remaining]


def repartition_deterministically(
    rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Partition and sort ``rows`` by a unique key, producing the same layout on any cluster.

    MLlib draws random numbers per partition, so a seed alone does not make a fit reproducible.
    Partition count and size both grow with the square root of ``row_count``.
    """
    num_partitions = max(1, math.isqrt(row_count) // _LAYOUT_COARSENESS)
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)
