"""Parse Markdown changelogs into one row per change and render monthly HTML reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName
from docglean.functions.instants import utc_date
from docglean.functions.reports import render_digest, render_release
from docglean.functions.text import strip_text
from docglean.operators.keyed import collect_ordered
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.feeds import (
    RELEASE_KEY,
    RELEASE_ORDER,
    known_releases,
    read_feeds,
)
from docglean.sources.files import publish_documents
from docglean.sources.tables import read_table

_BULLET_PATTERN = r"^[-*] "
_HEADING_PATTERN = r"^#{1,6} "
_ISSUE_PATTERN = r"\(#(\d{1,9})\)\z"


def changelog_notes(changelog: ColumnOrName) -> Column:
    """Extract the text of each changelog bullet point into an array."""
    return F.array_compact(
        F.transform(
            _split_lines(changelog),
            lambda line: _text_after_prefix(_BULLET_PATTERN, line),
        )
    )


def split_changelogs(releases: DataFrame) -> DataFrame:
    """Explode changelogs into one row per bullet point, with its heading and issue number."""
    lines = releases.select(
        *RELEASE_KEY, F.posexplode(_split_lines("changelog")).alias("line_pos", "line")
    ).withColumn("change_text", _text_after_prefix(_BULLET_PATTERN, F.col("line")))
    # Each window partition is one changelog, and the input is already partitioned by release key.
    window = Window.partitionBy(*RELEASE_KEY).orderBy("line_pos")
    changes = lines.select(
        *RELEASE_KEY,
        (F.count("change_text").over(window) - 1).cast("int").alias("pos"),
        F.last(_text_after_prefix(_HEADING_PATTERN, F.col("line")), ignorenulls=True)
        .over(window)
        .alias("heading"),
        "change_text",
    )
    issue = F.regexp_extract("change_text", _ISSUE_PATTERN, 1).try_cast("bigint")
    return changes.filter("change_text IS NOT NULL").withColumn("issue", issue)


def changelog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every known release's changelog into one row per change."""
    return split_changelogs(
        known_releases(read_feeds(spark, data_dir, changelogs=True))
    )


def publish_monthly_digests(
    releases: DataFrame, repos: DataFrame, output_dir: str
) -> DataFrame:
    """Render an HTML-escaped report per repository and UTC month, newest release first.

    Overwrites ``changelog_digests`` with ``<YYYY-MM>/<repo_id>.html`` files and returns the reports.
    """
    release_html = render_release("tag", changelog_notes("changelog"))
    monthly_releases = (
        releases.filter("published_at IS NOT NULL")
        .groupBy(
            "repo_id", F.trunc(utc_date("published_at"), "month").alias("release_month")
        )
        .agg(
            F.count("*").alias("releases"),
            F.reverse(collect_ordered(release_html, *RELEASE_ORDER)).alias("rendered"),
        )
    )
    digests = monthly_releases.join(
        repos.select("repo_id", "repo_name"), "repo_id"
    ).select(
        "repo_id",
        "release_month",
        "releases",
        render_digest("repo_name", "rendered").alias("html"),
    )
    digests = checkpoint(digests)
    path = "format_string('%04d-%02d/%d.html', year(release_month), month(release_month), repo_id)"
    documents = digests.selectExpr(f"{path} AS path", "html AS content")
    publish_documents(documents, f"{output_dir}/changelog_digests")
    return digests


def changelog_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each repository's monthly releases as an HTML report that is safe to publish."""
    return publish_monthly_digests(
        known_releases(read_feeds(spark, data_dir, changelogs=True)),
        read_table(spark, data_dir, "repos"),
        output_dir or new_scratch_dir(spark, "changelogs"),
    )


def _split_lines(changelog: ColumnOrName) -> Column:
    return F.transform(F.split(changelog, "\n"), strip_text)


def _text_after_prefix(pattern: str, line: Column) -> Column:
    """Return the stripped text after the prefix ``pattern``, or null if the line does not match."""
    return F.when(line.rlike(pattern), strip_text(F.regexp_replace(line, pattern, "")))
