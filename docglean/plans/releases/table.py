"""A persistent release table that retains history after releases age out of a feed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.operators.keyed import last_per_key
from docglean.operators.partitions import split_into_batches, repartition_small_scan
from docglean.parallel import run_concurrently
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.feeds import (
    LOG_ORDER,
    RELEASE_KEY,
    feed_items,
    open_feed_quarantine,
    parse_feeds,
    rejected_feeds,
)
from docglean.sources.store import KeyedTable, StoredTable
from docglean.sources.tables import read_table

_RELEASES_SCHEMA = """
    repo_id bigint, tag string, fetched_at timestamp, feed_id bigint, published_at timestamp,
    changelog string, first_seen_at timestamp, feeds_seen bigint"""
_MERGED_SCHEMA = "feed_id bigint, fetched_at timestamp, load string"


class ReleaseTable:
    """Manages the ``releases``, ``merged_feeds`` and ``quarantined_feeds`` tables in one directory.

    Loads are idempotent and may overlap or arrive out of order. ``merged_feeds`` tracks processed
    feeds with their load ID. It is written first, so if a load fails before writing its releases,
    the next load rolls back those entries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._releases = KeyedTable(
            spark, f"{folder}/releases", _RELEASES_SCHEMA, RELEASE_KEY
        )
        self._merged = StoredTable(spark, f"{folder}/merged_feeds", _MERGED_SCHEMA)
        self._quarantine = open_feed_quarantine(spark, folder)

    def read(self) -> DataFrame:
        """Return one row per repository and tag, as of the last completed load."""
        return self._releases.read().selectExpr(
            *RELEASE_KEY,
            "published_at",
            "changelog",
            "first_seen_at",
            "fetched_at AS last_seen_at",
            "feeds_seen",
        )

    def merge(self, feeds: DataFrame) -> None:
        """Upsert the releases from a batch of feeds."""
        self._forget_unfinished_load()
        load_id = uuid.uuid4().hex
        new_feeds = feeds.join(self._merged_in_period_of(feeds), "feed_id", "left_anti")
        parsed = checkpoint(parse_feeds(new_feeds.dropDuplicates(["feed_id"])))
        merged = parsed.select(*LOG_ORDER, F.lit(load_id).alias("load"))
        run_concurrently(
            self._spark,
            lambda: self._quarantine.merge(rejected_feeds(parsed)),
            lambda: self._merged.append(merged, load_id),
        )
        items = last_per_key(
            feed_items(parsed), ["feed_id", *RELEASE_KEY], ["item_pos"]
        )
        items = items.selectExpr(
            "* EXCEPT (item_pos)", "fetched_at AS first_seen_at", "1L AS feeds_seen"
        )
        updates = checkpoint(_deduplicate_releases(items))
        existing = self._releases.read_matching(updates.select(*RELEASE_KEY))
        self._releases.merge(
            _deduplicate_releases(updates.unionByName(existing)), load_id
        )

    def _merged_in_period_of(self, feeds: DataFrame) -> DataFrame:
        """Return merged feeds whose ``fetched_at`` is null or within the batch's time range."""
        merged = self._merged.read()
        if not self._merged.versions.newest():
            return merged
        fetched_micros = F.unix_micros("fetched_at")
        bounds = feeds.agg(F.min(fetched_micros), F.max(fetched_micros)).first()
        time_range = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
        return merged.filter(
            F.isnull("fetched_at") | F.col("fetched_at").between(*time_range)
        )

    def _forget_unfinished_load(self) -> None:
        started_id = self._merged.last_load()
        committed_id = self._releases.last_load()
        if started_id != committed_id:
            self._merged.replace(
                self._merged.read().filter(F.col("load") != started_id), committed_id
            )


def _deduplicate_releases(releases: DataFrame) -> DataFrame:
    """Return one row per release with values from the latest feed, regardless of arrival order."""
    return last_per_key(
        releases,
        RELEASE_KEY,
        LOG_ORDER,
        first_seen_at=F.min("first_seen_at"),
        feeds_seen=F.sum("feeds_seen"),
    )


def release_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert every poll into the persistent release table and return its contents."""
    table = ReleaseTable(spark, output_dir or new_scratch_dir(spark, "releases"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "release_feeds"), "fetched_at", loads
    ):
        table.merge(repartition_small_scan(batch, "feed_id"))
    return table.read()
