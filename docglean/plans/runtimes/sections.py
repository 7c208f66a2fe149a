"""Find the ids of the sections that contain library tables in archived pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import extract_section_tables
from docglean.operators.partitions import repartition_small_scan
from docglean.operators.reshape import has_truncated_row, skip_header, unpivot_pairs
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.archive import FILE_KEY, read_stored_pages
from docglean.sources.store import publish_tables

_SECTION_KEY = ["product_id", "section_id", "layout"]


def count_sections(
    files: DataFrame, output_dir: str, section_ids: Sequence[str] = ()
) -> DataFrame:
    """Count files, tables, pairs and libraries per product, section id and layout.

    Overwrites the ``section_pairs`` table. A table in a container yields no pairs if any of its
    rows is truncated.
    """
    tables = checkpoint(
        files.select(
            *FILE_KEY, F.inline(extract_section_tables("content", section_ids))
        )
    )
    body = skip_header("rows")
    sections = tables.select(
        *FILE_KEY,
        "sections",
        unpivot_pairs(body).alias("listed"),
        has_truncated_row(body).alias("broken")
    ).selectExpr(*FILE_KEY, "listed", "broken", "inline(sections)")
    pairs = sections.filter("layout = 'heading' OR NOT broken").selectExpr(
        *FILE_KEY, "section_id", "layout", "posexplode(listed) AS (pos, pair)"
    )
    pairs = pairs.selectExpr("* EXCEPT (pair)", "pair.*")
    pair_counts = (
        publish_tables(output_dir, section_pairs=pairs)["section_pairs"]
        .groupBy(_SECTION_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count(DISTINCT nullif(library, '')) AS libraries"),
        )
    )
    file_counts = sections.groupBy(_SECTION_KEY).agg(
        F.count("*").alias("files"), F.count("listed").alias("files_with_table")
    )
    return file_counts.join(pair_counts, _SECTION_KEY, "left").fillna(
        0, ["pairs", "libraries"]
    )


def library_section_survey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
    section_ids: Sequence[str] = (),
) -> DataFrame:
    """Find the ids of the headings and containers that hold library tables, and scrape them.

    If ``section_ids`` is empty, all ids are included.
    """
    files = repartition_small_scan(
        read_stored_pages(spark, data_dir, pages_dir), *FILE_KEY
    )
    return count_sections(
        files, output_dir or new_scratch_dir(spark, "sections"), section_ids
    )
