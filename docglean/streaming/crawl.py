"""Streams over the response log: the page archive, host health, crawl runs and recoveries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions.instants import DAY, MINUTE, elapsed, utc_date, floor_to_units
from docglean.functions.text import body_bytes, body_digest, body_size
from docglean.functions.urls import extract_host
from docglean.operators.as_of import as_of_join
from docglean.operators.by_id import filter_by_ids
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import first_per_key
from docglean.parallel import run_concurrently
from docglean.scratch import checkpoint
from docglean.sources.store import KeyedTable
from docglean.sources.tables import SCHEMAS
from docglean.sources.web import LOG_ORDER, is_error
from docglean.streaming.base import TableStream

SESSION_GAP = 30 * MINUTE
RECOVERY_WINDOW = DAY


class PageArchiveStream(TableStream):
    """Stores each URL's earliest status-200 response in ``pages``, and other statuses separately.

    Bodies are too large for streaming state, so each batch is compared with the stored timestamps
    instead. The scan is filtered to only the bodies that will be stored.
    """

    source = "page_responses"

    @cached_property
    def pages(self) -> KeyedTable:
        schema = """
            url string, response_id bigint, product_id bigint, fetched_at timestamp,
            size_bytes bigint, sha256 string, content binary"""
        return self.keyed_table("pages", schema, "url")

    @cached_property
    def other_responses(self) -> KeyedTable:
        return self.keyed_table("other_responses", SCHEMAS[self.source], "response_id")

    def write(self, batch: DataFrame, load: str) -> None:
        successes = batch.filter("status = 200")
        earliest = first_per_key(
            successes.select("url", *LOG_ORDER), ["url"], LOG_ORDER
        )
        updates = self.pages.earlier_than_stored(earliest, LOG_ORDER)
        pages = filter_by_ids(successes, updates.select("response_id")).withColumns(
            {
                "size_bytes": body_size("content"),
                "sha256": body_digest("content"),
                "content": body_bytes("content"),
            }
        )
        other_responses = batch.filter("status IS DISTINCT FROM 200").dropDuplicates(
            ["response_id"]
        )
        run_concurrently(
            self.spark,
            lambda: self.pages.merge(pages, load),
            lambda: self.other_responses.merge(other_responses, load),
        )

    def read(self) -> DataFrame:
        return self.pages.read().drop("content")


def stream_page_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Archive the earliest successful response for each URL as responses arrive."""
    return PageArchiveStream(spark, output_dir).catch_up(data_dir, landing_dir)


class HostHealthStream(TableStream):
    """Counts requests, errors and bytes per host and UTC day in ``host_days``."""

    source = "page_responses"
    output_mode = "update"

    @cached_property
    def host_days(self) -> KeyedTable:
        schema = """
            host string, fetch_day date, requests bigint, succeeded bigint, throttled bigint,
            errors bigint, size_bytes bigint, error_share double"""
        return self.keyed_table("host_days", schema, "host", "fetch_day")

    def transform(self, rows: DataFrame) -> DataFrame:
        responses = rows.select(
            "response_id",
            extract_host("url").alias("host"),
            utc_date("fetched_at").alias("fetch_day"),
            "status",
            body_size("content").alias("size_bytes"),
        )
        daily_stats = (
            responses.dropDuplicates(["response_id"])
            .groupBy("host", "fetch_day")
            .agg(
                F.count("*").alias("requests"),
                F.expr("count_if(status = 200) AS succeeded"),
                F.expr("count_if(status = 429) AS throttled"),
                F.count_if(is_error("status")).alias("errors"),
                F.sum("size_bytes").alias("size_bytes"),
            )
        )
        return daily_stats.withColumn("error_share", F.expr("errors / requests"))

    def write(self, batch: DataFrame, load: str) -> None:
        self.store_updates(self.host_days, batch, load)

    def read(self) -> DataFrame:
        return self.host_days.read()


def stream_host_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track the daily error rate and traffic of each crawled host."""
    return HostHealthStream(spark, output_dir).catch_up(data_dir, landing_dir)


class CrawlRunStream(TableStream):
    """Sessionizes each product's responses into ``runs``, split at gaps of 30 minutes or more.

    Spark's session windows either drop late rows or re-emit every session with each batch. Instead,
    each batch is merged with only the stored runs within the session gap of its time range, which
    can combine two existing runs.
    """

    source = "page_responses"

    @cached_property
    def runs(self) -> KeyedTable:
        schema = """
            product_id bigint, started_at timestamp, ended_at timestamp, requests bigint,
            errors bigint, size_bytes bigint"""
        return self.keyed_table("runs", schema, "product_id", "started_at")

    def transform(self, rows: DataFrame) -> DataFrame:
        responses = rows.select(
            "response_id",
            "product_id",
            F.col("fetched_at").alias("started_at"),
            F.col("fetched_at").alias("ended_at"),
            F.lit(1).alias("requests"),
            is_error("status").cast("int").alias("errors"),
            body_size("content").alias("size_bytes"),
        )
        return responses.dropDuplicates(["response_id"])

    def write(self, batch: DataFrame, load: str) -> None:
        # A 30-minute bucket cannot contain a session gap. Pre-aggregating by bucket limits the
        # window's input to 48 rows per product per day, regardless of the number of responses.
        time_bucket = floor_to_units(F.unix_micros("started_at"), SESSION_GAP)
        partial_runs = checkpoint(_aggregate_runs(batch.withColumn("run", time_bucket)))
        time_ranges = _batch_time_ranges(
            partial_runs, "product_id", "started_at", "ended_at"
        )
        gap = F.greatest(elapsed("ended_at", "since"), elapsed("until", "started_at"))
        nearby_runs = self.runs.read(
            time_ranges,
            lambda runs: runs.join(time_ranges, "product_id").filter(gap < SESSION_GAP),
        )
        self.runs.replace_part(
            nearby_runs, sessionize_runs(partial_runs.unionByName(nearby_runs)), load
        )

    def read(self) -> DataFrame:
        return self.runs.read()


def sessionize_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge each product's partial runs that overlap or are less than ``SESSION_GAP`` apart."""
    window = Window.partitionBy("product_id").orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partial_runs.withColumn(
        "after_pause", elapsed(prev_end, "started_at") >= SESSION_GAP
    )
    return _aggregate_runs(
        flagged.withColumn("run", F.count_if("after_pause").over(window))
    )


def _batch_time_ranges(batch: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the batch's time range for each key, as ``since`` and ``until``."""
    time_ranges = batch.groupBy(key).agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )
    return materialize_lookup(time_ranges)


def _aggregate_runs(partial_runs: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("requests", "errors", "size_bytes"))
    return (
        partial_runs.groupBy("product_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums,
        )
        .drop("run")
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Sessionize the response stream into crawl runs for each product."""
    return CrawlRunStream(spark, output_dir).catch_up(data_dir, landing_dir)


class FailureRecoveryStream(TableStream):
    """Stores each failed request in ``failures``, with the first success in the next 24 hours.

    Either event may arrive first, so success timestamps are also stored by day in ``successes``. A
    stream-stream join would pair every failure of a high-traffic URL with every success that day.
    """

    source = "page_responses"

    @cached_property
    def failures(self) -> KeyedTable:
        schema = """
            response_id bigint, url string, failed_at timestamp, recovery_id bigint,
            recovered_at timestamp"""
        return self.keyed_table("failures", schema, "url", "response_id")

    @cached_property
    def successes(self) -> KeyedTable:
        schema = "fetch_day date, response_id bigint, url string, fetched_at timestamp"
        return self.keyed_table("successes", schema, "fetch_day", "response_id")

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "url", *LOG_ORDER, "status", utc_date("fetched_at").alias("fetch_day")
        )

    def write(self, batch: DataFrame, load: str) -> None:
        self.successes.merge(batch.filter("status = 200").distinct(), load)
        time_ranges = _batch_time_ranges(batch, "url", "fetched_at", "fetched_at")

        def filter_to_range(
            rows: DataFrame, time_col: str, lookahead: int
        ) -> DataFrame:
            in_lookback = elapsed(time_col, "since") <= RECOVERY_WINDOW
            return rows.join(time_ranges, "url").filter(
                in_lookback & (elapsed("until", time_col) <= lookahead)
            )

        existing = self.failures.read(
            time_ranges, lambda rows: filter_to_range(rows, "failed_at", 0)
        )
        days = F.sequence(
            F.date_sub(utc_date("since"), 1), F.date_add(utc_date("until"), 1)
        )
        successes = self.successes.read(
            time_ranges.select(F.explode(days).alias("fetch_day")),
            lambda rows: filter_to_range(rows, "fetched_at", RECOVERY_WINDOW),
        )
        new_failures = batch.filter(is_error("status")).select(
            "response_id", "url", "fetched_at"
        )
        failures = (
            existing.select("response_id", "url", "failed_at")
            .union(new_failures)
            .distinct()
        )
        self.failures.replace_part(
            existing, match_recoveries(failures, successes), load
        )

    def read(self) -> DataFrame:
        return self.failures.read()


def match_recoveries(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Match each failure to the earliest strictly later success for its URL within 24 hours."""
    # Negate the timestamps so that the backward as-of join finds the next success.
    matched = as_of_join(
        failures.withColumn("time_left", -F.unix_micros("failed_at") - 1),
        successes.selectExpr(
            "url",
            "-unix_micros(fetched_at) AS time_left",
            "struct(~response_id AS lowest_first, response_id, fetched_at) AS success",
        ),
        ["url"],
        "time_left",
        "success",
    )
    in_recovery_window = elapsed("failed_at", "success.fetched_at") <= RECOVERY_WINDOW
    recovery = F.when(in_recovery_window, F.col("success"))
    return matched.select(
        *failures.columns,
        recovery["response_id"].alias("recovery_id"),
        recovery["fetched_at"].alias("recovered_at"),
    )


def stream_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Match each failed request to its successful retry, retaining unrecovered failures."""
    return FailureRecoveryStream(spark, output_dir).catch_up(data_dir, landing_dir)
