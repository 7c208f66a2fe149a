"""Streams that process release feed polls."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import SECOND, days_between, elapsed, floor_to_units
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import first_per_key
from docglean.parallel import run_concurrently
from docglean.plans.releases.rhythm import order_releases
from docglean.scratch import checkpoint
from docglean.sources.feeds import (
    LOG_ORDER,
    RELEASE_KEY,
    RELEASE_ORDER,
    feed_items,
    open_feed_quarantine,
    known_releases,
    parse_feeds,
    rejected_feeds,
)
from docglean.sources.store import KeyedTable
from docglean.streaming.base import TableStream


class NewReleaseStream(TableStream):
    """Stores the first poll that listed each release as published in ``announcements``.

    Rejected feeds are written to ``quarantined_feeds``.
    """

    source = "release_feeds"

    @cached_property
    def announcements(self) -> KeyedTable:
        schema = """
            repo_id bigint, tag string, feed_id bigint, seen_at timestamp, published_at timestamp,
            delay_seconds bigint"""
        return self.keyed_table("announcements", schema, *RELEASE_KEY)

    @cached_property
    def quarantine(self) -> KeyedTable:
        return open_feed_quarantine(self.spark, self.folder)

    def transform(self, rows: DataFrame) -> DataFrame:
        return parse_feeds(rows, changelogs=False)

    def write(self, batch: DataFrame, load: str) -> None:
        parsed_feeds = checkpoint(batch)
        published_items = (
            feed_items(parsed_feeds)
            .filter("published_at IS NOT NULL")
            .withColumnRenamed("fetched_at", "seen_at")
            .withColumn("from_end", -F.col("item_pos"))
        )
        earliest = first_per_key(
            published_items, RELEASE_KEY, ["seen_at", "feed_id", "from_end"]
        )
        updates = self.announcements.earlier_than_stored(
            earliest, ["seen_at", "feed_id"]
        ).withColumn(
            "delay_seconds", floor_to_units(elapsed("published_at", "seen_at"), SECOND)
        )
        run_concurrently(
            self.spark,
            lambda: self.announcements.merge(updates, load),
            lambda: self.quarantine.merge(rejected_feeds(parsed_feeds), load),
        )

    def read(self) -> DataFrame:
        return self.announcements.read()


def stream_new_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Record each release once, at the first poll that lists it, and measure detection latency."""
    return NewReleaseStream(spark, output_dir).catch_up(data_dir, landing_dir)


class ReleaseCadenceStream(TableStream):
    """Stores known ``releases``, and each repository's mean gap between releases in ``cadence``.

    A running total would not work, because gaps are rounded individually and a poll can change any
    publication date. Each batch recomputes the affected repositories from their stored dates.
    """

    source = "release_feeds"

    @cached_property
    def releases(self) -> KeyedTable:
        schema = """
            repo_id bigint, tag string, fetched_at timestamp, feed_id bigint,
            published_at timestamp"""
        return self.keyed_table("releases", schema, *RELEASE_KEY)

    @cached_property
    def cadence(self) -> KeyedTable:
        schema = """
            repo_id bigint, releases bigint, avg_gap_days double, latest_tag string,
            latest_at timestamp"""
        return self.keyed_table("cadence", schema, "repo_id")

    def transform(self, rows: DataFrame) -> DataFrame:
        return parse_feeds(rows, changelogs=False).filter("verdict = 'good'")

    def write(self, batch: DataFrame, load: str) -> None:
        valid_feeds = checkpoint(batch)
        self.releases.merge(
            self.releases.later_than_stored(known_releases(valid_feeds), LOG_ORDER),
            load,
        )
        repo_ids = valid_feeds.select("repo_id").distinct()
        published = self.releases.read_matching(materialize_lookup(repo_ids)).filter(
            "published_at IS NOT NULL"
        )
        ordered_releases = order_releases(published).rows
        stats = ordered_releases.groupBy("repo_id").agg(
            F.count("*").alias("releases"),
            F.avg(days_between("previous_at", "published_at")).alias("avg_gap_days"),
            F.max_by("tag", F.struct(*RELEASE_ORDER)).alias("latest_tag"),
            F.max("published_at").alias("latest_at"),
        )
        cadence = repo_ids.join(stats, "repo_id", "left").fillna(
            0, ["releases", "avg_gap_days"]
        )
        self.cadence.merge(cadence, load)

    def read(self) -> DataFrame:
        return self.cadence.read()


def stream_release_cadence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update each repository's average time between releases as polls arrive."""
    return ReleaseCadenceStream(spark, output_dir).catch_up(data_dir, landing_dir)
