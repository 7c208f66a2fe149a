"""Replay HTTP fetches from the response log.

Requests are a side effect, and Spark may run a task twice. Crawling (see
:mod:`docglean.sources.http`) therefore only appends to a log, and every analysis joins against that
log: each URL resolves to its latest response, and redirects are followed through the log.
"""

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.functions.urls import drop_fragment, resolve_url
from docglean.operators.by_id import drop_false_positives, prefilter_by_ids
from docglean.operators.joins import (
    ROWS_PER_SALT,
    broadcast_if_small,
    fits_broadcast,
    materialize_lookup,
    salted_join,
    total_bytes,
)
from docglean.operators.keyed import last_per_key
from docglean.operators.sets import union_all
from docglean.scratch import checkpoint_with_metric
from docglean.session import limit_python_batches
from docglean.sources.tables import read_table

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30
LOG_ORDER = ("fetched_at", "response_id")


def is_error(status: ColumnOrName) -> Column:
    """Return whether ``status`` is null (no response) or at least 400."""
    status = as_column(status)
    return status.isNull() | (status >= 400)


def redirect_target() -> Column:
    """Return the absolute URL that a response redirects to, or null if there is none."""
    is_redirect = F.col("status").isin(*REDIRECT_STATUSES) & (
        F.col("redirect_to") != ""
    )
    return F.when(is_redirect, resolve_url("url", "redirect_to"))


class RecordedWeb:
    """Fetches URLs from a ``page_responses`` log.

    URLs and redirects are resolved once, without reading response bodies. Bodies are then read by
    response ID, and each is parsed once regardless of how many URLs resolve to it. Jobs that share
    an instance reuse that work.

    The body scan is filtered by the requested IDs, and pages are parsed in the task that read them.
    Only the parsed results are joined, so bodies are not shuffled however many are requested.
    """

    def __init__(self, responses: DataFrame, max_redirects: int = MAX_REDIRECTS):
        if max_redirects < 1:
            raise ValueError("max_redirects must be at least 1.")
        limit_python_batches(responses.sparkSession)
        self.responses = responses
        self.max_redirects = max_redirects

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RecordedWeb":
        """Create an instance from the ``page_responses`` table in ``data_dir``."""
        return cls(read_table(spark, data_dir, "page_responses"))

    @property
    def requested(self) -> DataFrame:
        """Every distinct ``url`` in the log."""
        latest, _ = self._latest
        return latest.select("url")

    @property
    def live_pages(self) -> DataFrame:
        """``url`` and ``response_id`` of the URLs whose own latest response has status 200."""
        latest, _ = self._latest
        return latest.filter("status = 200").select("url", "response_id")

    @property
    def outcomes(self) -> DataFrame:
        """The fetch outcome of each recorded ``url`` after following redirects.

        Includes ``final_url``, ``redirects``, ``status``, ``outcome`` and, if the outcome is
        ``ok``, the page's ``response_id``. The failure outcomes are ``too_many_redirects``,
        ``unrecorded`` (the final URL was never requested), ``no_answer`` and ``http_error``.
        """
        outcomes, _ = self._outcomes
        return outcomes

    def fetch(self, requests: DataFrame, url_col: str = "url") -> DataFrame:
        """Left join ``requests`` to :attr:`outcomes` on ``url_col``, ignoring URL fragments."""
        outcomes = broadcast_if_small(*self._outcomes).withColumnRenamed(
            "url", "_address"
        )
        return (
            requests.withColumn("_address", drop_fragment(url_col))
            .join(outcomes, "_address", "left")
            .withColumn("outcome", F.expr("coalesce(outcome, 'unrecorded')"))
            .drop("_address")
        )

    def scrape(
        self, fetched: DataFrame, *arg_cols: str, **results: Column
    ) -> DataFrame:
        """Add the ``results`` columns, evaluated on the page for each row's ``response_id``.

        The expressions may reference ``content``, ``fetched_at`` and the columns in ``arg_cols``.
        Results are null where the response ID or an argument is null. Argument columns must be
        joined to the bodies, which shuffles the requested bodies if the input is very large.
        """
        keys = ["response_id", *arg_cols]
        metrics = F.array(
            F.count("*"), total_bytes(fetched), total_bytes(fetched.select(*keys))
        )
        fetched, (row_count, size_bytes, key_bytes) = checkpoint_with_metric(
            fetched, metrics
        )
        matched = fetched.dropna(subset=keys)
        pages = prefilter_by_ids(self._bodies, matched.select("response_id"), key_bytes)
        if arg_cols:
            page_args = broadcast_if_small(matched.select(*keys).distinct(), key_bytes)
            pages = pages.join(page_args, "response_id")
        parsed = pages.select(*keys, *_alias_columns(results))
        # Many URLs can resolve to one page, which skews the join. Failed fetches bypass the join,
        # since their null keys would also all end up in one partition.
        if row_count <= ROWS_PER_SALT and fits_broadcast(matched, size_bytes):
            scraped = parsed.dropDuplicates(keys).join(F.broadcast(matched), keys)
        else:
            scraped = salted_join(
                matched, parsed, keys, fetched.columns, drop_copies=True
            )
        skipped = fetched.filter(" OR ".join(f"{key} IS NULL" for key in keys))
        return skipped.unionByName(scraped, allowMissingColumns=True)

    def scrape_live_pages(self, **results: Column) -> DataFrame:
        """Return each live page's ``url``, ``response_id`` and ``results``, which may use both."""
        _, size_bytes = self._latest
        return self._parse(self.live_pages, size_bytes, results)

    def scrape_history(self, urls: DataFrame, **results: Column) -> DataFrame:
        """Evaluate ``results`` on every status-200 response logged for each ``url`` in ``urls``.

        Redirects are not followed. Adds ``response_id`` and ``fetched_at`` to the distinct rows
        of ``urls``, whose columns the expressions may reference.
        """
        snapshots = (
            self.responses.filter("status = 200").select("url", *LOG_ORDER).distinct()
        )
        selected = snapshots.join(materialize_lookup(urls.distinct()), "url")
        return self._parse(
            *checkpoint_with_metric(selected, total_bytes(selected)), results
        )

    def _parse(
        self, selected: DataFrame, size_bytes: int, results: dict[str, Column]
    ) -> DataFrame:
        """Parse the selected responses, deduplicating after parsing, when the rows are small."""
        response_ids = selected.select("response_id")
        pages = prefilter_by_ids(self._bodies, response_ids, size_bytes)
        if not set(selected.columns) <= set(pages.columns):
            page_args = broadcast_if_small(
                selected.drop("url", "fetched_at"), size_bytes
            )
            pages = pages.join(page_args, "response_id")
        parsed = pages.select(*selected.columns, *_alias_columns(results))
        keys = [name for name in selected.columns if name not in ("url", "fetched_at")]
        return drop_false_positives(
            parsed.dropDuplicates(keys), response_ids, size_bytes
        )

    @property
    def _bodies(self) -> DataFrame:
        return self.responses.filter("status = 200").select(
            "url", *LOG_ORDER, "content"
        )

    @cached_property
    def _latest(self) -> tuple[DataFrame, int]:
        """The latest response per URL, without its body, and the result's total size in bytes."""
        metadata = self.responses.select("url", *LOG_ORDER, "status", "redirect_to")
        latest = last_per_key(metadata, ["url"], LOG_ORDER).select(
            "url", "response_id", "status", redirect_target().alias("target")
        )
        return checkpoint_with_metric(latest, total_bytes(latest))

    @cached_property
    def _outcomes(self) -> tuple[DataFrame, int]:
        latest, latest_bytes = self._latest
        hops = latest.filter("target IS NOT NULL").selectExpr(
            "url", "target AS final_url", "1 AS redirects"
        )
        targets = broadcast_if_small(latest, latest_bytes).withColumnRenamed(
            "url", "final_url"
        )
        redirected = _follow(hops, latest_bytes, self.max_redirects).join(
            targets, "final_url", "left"
        )
        redirected, redirected_bytes = checkpoint_with_metric(
            redirected, total_bytes(redirected)
        )
        direct = latest.selectExpr("*", "url AS final_url", "0 AS redirects")
        resolved = direct.filter("target IS NULL").unionByName(redirected)
        outcomes = resolved.selectExpr(
            "url",
            "final_url",
            "redirects",
            "status",
            """CASE WHEN target IS NOT NULL THEN 'too_many_redirects'
                    WHEN response_id IS NULL THEN 'unrecorded'
                    WHEN status IS NULL THEN 'no_answer'
                    WHEN status = 200 THEN 'ok'
                    ELSE 'http_error' END AS outcome""",
            "CASE WHEN status = 200 THEN response_id END AS response_id",
        )
        return outcomes, latest_bytes + redirected_bytes


def route_failures(fetched: DataFrame, on_error: str) -> DataFrame:
    """Handle failed fetches: ``keep`` their rows, ``drop`` them, or ``fail`` the job."""
    if on_error == "keep":
        return fetched
    if on_error == "drop":
        return fetched.filter("outcome = 'ok'")
    if on_error == "fail":
        message_sql = "concat_ws(' ', 'Could not fetch', url, outcome, status)"
        return fetched.filter(f"assert_true(outcome = 'ok', {message_sql}) IS NULL")
    raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}.")


def fetch_problems(**fetches_by_kind: DataFrame) -> DataFrame:
    """Report each product's failed fetches, using the keyword names as ``page_kind``."""
    return union_all(
        df.filter("outcome != 'ok'").selectExpr(
            "product_id",
            f"'{page_kind}' AS page_kind",
            "url",
            "outcome AS problem",
            "status",
        )
        for page_kind, df in fetches_by_kind.items()
    )


def _alias_columns(results: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in results.items()]


def _follow(hops: DataFrame, hops_bytes: int, max_hops: int) -> DataFrame:
    """Follow each redirect chain until it ends or reaches ``max_hops`` hops.

    Single hops are self-joined into segments of about ``sqrt(max_hops)`` hops, and segments into
    full chains. For 30 hops, this takes four joins if all chains are short. Longer chains,
    including redirect loops, take five more.
    """
    segment_length = math.isqrt(max_hops)
    num_segments, extra_hops = divmod(max_hops, segment_length)
    hop = broadcast_if_small(hops, hops_bytes)
    segments = reduce(_extend_redirect_chains, [hop] * (segment_length - 1), hops)
    may_continue = F.col("redirects") == segment_length
    metrics = F.array(total_bytes(segments), F.count_if(may_continue))
    segments, (segments_bytes, pending_count) = checkpoint_with_metric(
        segments, metrics
    )
    if not pending_count:
        return segments
    steps = [broadcast_if_small(segments, segments_bytes)] * (num_segments - 1) + [
        hop
    ] * extra_hops
    return segments.filter(~may_continue).union(
        reduce(_extend_redirect_chains, steps, segments.filter(may_continue))
    )


def _extend_redirect_chains(chains: DataFrame, steps: DataFrame) -> DataFrame:
    next_steps = steps.toDF("final_url", "next_url", "more_redirects")
    return chains.join(next_steps, "final_url", "left").selectExpr(
        "url",
        "coalesce(next_url, final_url) AS final_url",
        "redirects + coalesce(more_redirects, 0) AS redirects",
    )
