"""A stream that tracks the history of every release note seen on a page."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import extract_list_paragraphs
from docglean.plans.notes.pages import NOTES_ID
from docglean.sources.store import KeyedTable
from docglean.sources.web import LOG_ORDER
from docglean.streaming.base import TableStream

# Sentinel note added to every snapshot to hold page-level aggregates. Real notes are never empty.
_WHOLE_PAGE = ""


class ReleaseNoteStream(TableStream):
    """Stores the first and last snapshot containing each note, per URL, in ``notes``.

    A snapshot is a status-200 response that contains notes. Pages are parsed as they are read, so
    only their notes are shuffled.
    """

    source = "page_responses"
    output_mode = "update"

    @cached_property
    def notes(self) -> KeyedTable:
        snapshot_type = "struct<fetched_at: timestamp, response_id: bigint>"
        schema = f"url string, note string, snapshots bigint, first {snapshot_type}, last {snapshot_type}"
        return self.keyed_table("notes", schema, "url", "note")

    def transform(self, rows: DataFrame) -> DataFrame:
        note_texts = extract_list_paragraphs("content", F.lit(NOTES_ID))["tight_text"]
        notes = F.array_union(note_texts, F.lit([_WHOLE_PAGE])).alias("notes")
        snapshot = F.struct(*LOG_ORDER)
        return (
            rows.filter("status = 200")
            .select("url", *LOG_ORDER, notes)
            .filter("size(notes) > 1")
            .dropDuplicates(["response_id"])
            .withColumn("note", F.explode("notes"))
            .groupBy("url", "note")
            .agg(
                F.count("*").alias("snapshots"),
                F.min(snapshot).alias("first"),
                F.max(snapshot).alias("last"),
            )
        )

    def write(self, batch: DataFrame, load: str) -> None:
        self.store_updates(self.notes, batch, load)

    def read(self) -> DataFrame:
        notes = self.notes.read()
        is_sentinel = F.col("note") == _WHOLE_PAGE
        pages = notes.filter(is_sentinel).selectExpr(
            "url", "first AS page_first", "last AS page_last"
        )
        return (
            notes.filter(~is_sentinel)
            .join(pages, "url")
            .selectExpr(
                "url",
                "note",
                "snapshots",
                "first.fetched_at AS first_seen_at",
                "last.fetched_at AS last_seen_at",
                "first != page_first AS added_later",
                "last = page_last AS is_current",
            )
        )


def stream_release_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Record all release notes as pages arrive, and flag those that were later added or removed."""
    return ReleaseNoteStream(spark, output_dir).catch_up(data_dir, landing_dir)
