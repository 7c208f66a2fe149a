"""Deduplication and aggregation to one row or value per key.

These use aggregates rather than windows. With map-side partial aggregation, even a hot key
shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.operators.partitions import repartition_by_keys
from docglean.operators.sets import union_all


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, with all its columns."""
    return _select_row_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key. ``aggregates`` add or replace columns."""
    return _select_row_per_key(rows, keys, order, F.max, **aggregates)


def deduplicate_keep_last(
    rows: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the first position and the last values, like a Python dict."""
    return last_per_key(
        rows, keys, [position_col], **{position_col: F.min(position_col)}
    )


def align_by_key(
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    num_partitions: int | None = None,
    **sides: DataFrame,
) -> DataFrame:
    """Return one row per key, with a column per side holding its first ``value_col`` by ``order``.

    The column is null if that side lacks the key. This is a full outer join plus deduplication
    in a single shuffle, into ``num_partitions`` partitions if given.
    """
    tagged = (
        rows.select(
            *keys,
            value_col,
            F.struct(*order).alias("_place"),
            F.lit(side_index).alias("_side"),
        )
        for side_index, rows in enumerate(sides.values())
    )
    first_values = (
        F.min_by(
            value_col, F.when(F.col("_side") == side_index, F.col("_place"))
        ).alias(name)
        for side_index, name in enumerate(sides)
    )
    return (
        repartition_by_keys(union_all(tagged), num_partitions, keys)
        .groupBy(*keys)
        .agg(*first_values)
    )


def collect_ordered(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Collect a group's non-null values into an array sorted by ``order``.

    The array is stored in a single row, so use this aggregate only on groups of bounded size.
    """
    value = as_column(value)
    entry = F.struct(F.struct(*order).alias("order"), value.alias("value"))
    return F.sort_array(F.collect_list(F.when(value.isNotNull(), entry)))["value"]


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
    **aggregates: Column,
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*order, *other_columns)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated.select(
        *(
            name if name in aggregated.columns else f"_row.{name}"
            for name in output_columns
        )
    )
