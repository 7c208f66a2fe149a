"""Incrementally maintained history (SCD Type 2) of the library versions in each runtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import align_by_key, last_per_key
from docglean.operators.ordered import lead_value, in_order
from docglean.operators.partitions import (
    is_skewed_group,
    repartition_by_keys,
    joins_in_place,
    split_into_batches,
    estimate_sort_partitions,
)
from docglean.operators.reshape import flatten_sections
from docglean.scratch import new_scratch_dir
from docglean.sources.manifests import RUNTIME_KEY, read_manifests
from docglean.sources.store import KeyedTable
from docglean.sources.tables import SCHEMAS

CAPTURE_KEY = (*RUNTIME_KEY, "captured_at")
LIBRARY_KEY = (*RUNTIME_KEY, "section", "library")
PERIOD_KEY = (*LIBRARY_KEY, "valid_from")
HISTORY_SCHEMA = """
    product_id bigint, runtime string, section string, library string, valid_from timestamp,
    version string, valid_to timestamp"""

_ENTRY_COUNT_EXPR = (
    "aggregate(sections, 0L, (sum, each) -> sum + greatest(size(each.libraries), 0))"
)
# When partitioned by runtime, an entry is sorted in its manifest, as a start, an end and a period.
_SORTS_PER_ENTRY = 4


def count_entries(manifests: DataFrame) -> int:
    """Return the total number of library entries across all manifests."""
    (entry_count,) = manifests.selectExpr(
        f"coalesce(sum({_ENTRY_COUNT_EXPR}), 0)"
    ).first()
    return entry_count


def explode_manifest_entries(
    captures: DataFrame, num_partitions: int | None = None, cut: bool = True
) -> DataFrame:
    """Explode manifests into their complete entries, each valid until its runtime's next manifest.

    ``captures`` has one manifest per runtime and timestamp, with the runtime's latest capture time
    in ``last``. The latest manifest is open-ended, so it skips the sort and the end time lookup.
    """
    older = captures.filter("captured_at < last")
    latest = captures.filter("captured_at = last")
    closed = in_order(
        older,
        RUNTIME_KEY,
        ["captured_at"],
        num_partitions,
        cut,
        valid_to=lead_value("captured_at"),
    ).withColumn("valid_to", F.coalesce("valid_to", "last"))
    with_validity = closed.unionByName(latest, allowMissingColumns=True)
    entries = flatten_sections(with_validity).filter(
        "section != '' AND library != '' AND version != ''"
    )
    return entries.selectExpr(
        *LIBRARY_KEY,
        "captured_at AS valid_from",
        "version",
        "valid_to",
        "section_pos",
        "entry_pos",
    )


def merge_version_periods(
    entries: DataFrame, num_partitions: int | None = None, cut: bool = True
) -> DataFrame:
    """Merge consecutive entries with the same version into validity periods.

    If a manifest has duplicate entries, the first is used. Entries that end at a timestamp are
    compared with those that start at it, so only the changes need sorting: a period runs from one
    change to the next.
    """
    end_events = entries.filter("valid_to IS NOT NULL").withColumn(
        "valid_from", F.col("valid_to")
    )
    versions = align_by_key(
        PERIOD_KEY,
        ["section_pos", "entry_pos"],
        "version",
        num_partitions,
        version=entries,
        before=end_events,
    )
    changes = versions.filter("version IS DISTINCT FROM before").drop("before")
    periods = in_order(
        changes,
        LIBRARY_KEY,
        ["valid_from"],
        num_partitions,
        cut,
        valid_to=lead_value("valid_from"),
    )
    return periods.filter("version IS NOT NULL")


class VersionHistory:
    """Maintains the ``history`` and ``captures`` tables under one directory.

    The periods alone do not show when the manifest after a late-arriving one was captured, so the
    manifests are stored too. Each batch rebuilds a runtime from its earliest manifest in that batch
    and writes only the changed periods. Merges are therefore idempotent and order-independent, and
    an in-order batch leaves older history untouched. The partition count scales with the number of
    affected entries, so larger batches do not need more memory per task.

    Every rebuild step operates within a single runtime, so data is partitioned by runtime once,
    before the manifests are flattened. Only skewed runtimes are split and shuffled at each step.
    They are written separately; rerunning an interrupted batch completes it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._captures = KeyedTable(
            spark, f"{base_dir}/captures", SCHEMAS["runtime_manifests"], CAPTURE_KEY
        )
        self._history = KeyedTable(
            spark, f"{base_dir}/history", HISTORY_SCHEMA, PERIOD_KEY
        )

    def read(self) -> DataFrame:
        """Return the stored periods. ``valid_to`` is null for current periods."""
        return self._history.read()

    def merge(self, manifests: DataFrame) -> None:
        """Upsert a batch of manifests, breaking ties on capture time by the highest manifest id."""
        spark = manifests.sparkSession
        num_partitions = estimate_sort_partitions(spark, count_entries(manifests))
        deduplicated = last_per_key(
            repartition_by_keys(manifests, num_partitions, CAPTURE_KEY),
            CAPTURE_KEY,
            ["manifest_id"],
        )
        self._captures.merge(
            self._captures.later_than_stored(deduplicated, ["manifest_id"])
        )

        key_cols = list(RUNTIME_KEY)
        runtimes = materialize_lookup(
            manifests.groupBy(key_cols).agg(F.min("captured_at").alias("since"))
        )
        runtime_stats = materialize_lookup(
            _runtime_sizes(*self._stored_since(runtimes))
        )
        # Write even when the batch is empty, so the table exists for downstream readers.
        totals = sorted(runtime_stats.groupBy("large").sum("entries").collect()) or [
            (False, 0)
        ]
        for is_large, entry_count in totals:
            rebuild = self._rebuild_large if is_large else self._rebuild_small
            rebuild(
                runtime_stats.filter(F.col("large") == is_large).select(
                    *key_cols, "since", "last"
                ),
                entry_count,
            )

    def _stored_since(self, runtimes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read the manifests and affected periods of the given ``runtimes`` from ``since`` onward."""
        key_cols = list(RUNTIME_KEY)
        captures = self._captures.read(
            runtimes,
            lambda df: df.join(runtimes, key_cols).filter("captured_at >= since"),
        )
        affected_periods = self._history.read(
            runtimes,
            lambda df: df.join(runtimes, key_cols).filter(
                "valid_to IS NULL OR valid_to >= since"
            ),
        )
        return captures, affected_periods

    def _rebuild_small(self, runtimes: DataFrame, entry_count: int) -> None:
        spark = runtimes.sparkSession
        key_cols = list(RUNTIME_KEY)
        # A union preserves partitioning only if its inputs have the same fixed partition count.
        num_partitions = estimate_sort_partitions(spark, _SORTS_PER_ENTRY * entry_count)
        num_partitions = num_partitions or spark.sparkContext.defaultParallelism
        captures, affected_periods = self._stored_since(runtimes)
        entries = explode_manifest_entries(
            repartition_by_keys(
                captures.join(runtimes, key_cols), num_partitions, key_cols
            ),
            cut=False,
        )
        prior_periods = repartition_by_keys(
            _periods_before_load(affected_periods, runtimes), num_partitions, key_cols
        )
        periods = merge_version_periods(
            entries.unionByName(prior_periods, allowMissingColumns=True), cut=False
        )
        with joins_in_place(spark):
            self._history.replace_part(
                repartition_by_keys(affected_periods, num_partitions, key_cols), periods
            )

    def _rebuild_large(self, runtimes: DataFrame, entry_count: int) -> None:
        num_partitions = estimate_sort_partitions(runtimes.sparkSession, entry_count)
        captures, affected_periods = self._stored_since(runtimes)
        entries = explode_manifest_entries(
            captures.join(runtimes, list(RUNTIME_KEY)), num_partitions
        )
        entries = entries.unionByName(
            _periods_before_load(affected_periods, runtimes), allowMissingColumns=True
        )
        periods = repartition_by_keys(
            merge_version_periods(entries, num_partitions), num_partitions, PERIOD_KEY
        )
        self._history.replace_part(
            repartition_by_keys(affected_periods, num_partitions, PERIOD_KEY), periods
        )


def _runtime_sizes(captures: DataFrame, affected_periods: DataFrame) -> DataFrame:
    """Return each runtime's ``entries`` count, ``large`` skew flag and capture time range."""
    entry_counts = captures.selectExpr(
        *RUNTIME_KEY, f"{_ENTRY_COUNT_EXPR} AS entries", "captured_at"
    )
    return (
        entry_counts.union(
            affected_periods.selectExpr(
                *RUNTIME_KEY, "1 AS entries", "NULL AS captured_at"
            )
        )
        .groupBy(*RUNTIME_KEY)
        .agg(
            F.zeroifnull(F.sum("entries")).alias("entries"),
            F.min("captured_at").alias("since"),
            F.max("captured_at").alias("last"),
        )
        .withColumn("large", is_skewed_group(F.col("entries")))
    )


def _periods_before_load(affected_periods: DataFrame, runtimes: DataFrame) -> DataFrame:
    """Return periods that started before the batch, to use in place of the manifests they cover."""
    prior_periods = affected_periods.join(runtimes, list(RUNTIME_KEY)).filter(
        "valid_from < since"
    )
    return prior_periods.selectExpr(*PERIOD_KEY, "version", "since AS valid_to")


def manifest_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the manifests in batches into a history of each runtime's library versions."""
    history = VersionHistory(
        spark, output_dir or new_scratch_dir(spark, "version-history")
    )
    for batch in split_into_batches(
        read_manifests(spark, data_dir), "captured_at", loads
    ):
        history.merge(batch)
    return history.read()
