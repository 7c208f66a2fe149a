"""Flatten library tables and nested lists into labelled rows and pivot them to a version matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from docglean.functions import ColumnOrName
from docglean.functions.runtimes import base_version, is_gpu, variant_label


def skip_header(rows: ColumnOrName) -> Column:
    """Drop a table's first row, regardless of its contents."""
    return F.slice(rows, 2, F.size(rows))


def has_truncated_row(rows: ColumnOrName) -> Column:
    """Check whether any row ends before or partway through its third library/version pair."""
    return F.exists(
        rows,
        lambda cells: (F.size(cells) < 5)
        | ((F.size(cells) == 5) & (F.get(cells, 4) != "")),
    )


def unpivot_pairs(rows: ColumnOrName, pairs_per_row: int = 3) -> Column:
    """Unpivot alternating library and version cells into one ``array<struct<library, version>>``.

    A row's first pair is always kept. Later pairs without a library name are dropped as padding.
    A missing version cell becomes null, and cells after the last pair are ignored.
    """

    def extract_pairs(cells: Column) -> Column:
        pairs = F.transform(
            F.lit(list(range(0, 2 * pairs_per_row, 2))),
            lambda offset: F.struct(
                F.get(cells, offset).alias("library"),
                F.get(cells, offset + 1).alias("version"),
            ),
        )
        return F.filter(
            pairs, lambda pair, index: (index == 0) | (pair["library"] != "")
        )

    return F.flatten(F.transform(rows, extract_pairs))


def label_variants(rows: DataFrame) -> DataFrame:
    """Add ``base_version``, ``is_gpu`` and ``variant`` to rows with a runtime and a section."""
    return rows.withColumn("base_version", base_version("runtime")).withColumns(
        {
            "is_gpu": is_gpu("section"),
            "variant": variant_label("base_version", "section"),
        }
    )


def flatten_sections(runtimes: DataFrame) -> DataFrame:
    """Explode each runtime's nested ``sections`` into one labelled row per library.

    ``sections`` is an ``array<struct<section, libraries>>`` or a map from section to libraries,
    and ``libraries`` is an ``array<struct<library, version>>``. Nulls and empty collections produce
    no rows. Other columns are kept, and ``section_pos`` and ``entry_pos`` record the array order.
    """
    sections = F.col("sections")
    if isinstance(runtimes.schema["sections"].dataType, MapType):
        sections = F.arrays_zip(
            F.map_keys(sections).alias("section"),
            F.map_values(sections).alias("libraries"),
        )
    other_columns = [name for name in runtimes.columns if name != "sections"]
    section_rows = runtimes.select(
        *other_columns, F.posexplode(sections).alias("section_pos", "_section")
    )
    # Compute labels once per section, before exploding the libraries.
    labelled = label_variants(
        section_rows.select(*other_columns, "section_pos", "_section.*")
    )
    return (
        labelled.select("*", F.posexplode("libraries").alias("entry_pos", "_entry"))
        .filter("_entry IS NOT NULL")
        .select("*", "_entry.library", "_entry.version")
        .drop("libraries", "_entry")
    )


def pivot_versions(
    entries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    variants: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per variant, holding the first version by ``order``.

    Null versions are ignored. If ``variants`` is omitted, Spark first computes the distinct values.
    """
    if variants is not None:
        entries = entries.filter(F.col("variant").isin(*variants))
        variants = list(variants)
    sort_key = F.when(F.isnotnull("version"), F.struct(*order))
    return (
        entries.groupBy(*keys)
        .pivot("variant", variants)
        .agg(F.min_by("version", sort_key))
    )
