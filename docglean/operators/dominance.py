"""Dominance aggregates over points with a higher rank than a query and an equal or earlier time.

Joining each query to all points with the same key is quadratic for a hot key. However, one rank
exceeds another if and only if it has a 1 at the most significant bit where they differ. Points and
queries are therefore exploded into small dyadic cells, at most one per bit, so that each qualifying
pair shares exactly one cell. A running aggregate over time within each cell then gives the result
in ``O(n log n)``.

Cells cost several shuffled rows per query. Each query is therefore first compared with a short list
of its key's top-ranked points, and falls back to the cells only if points outside that list may
also outrank it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docglean.operators.joins import materialize_lookup
from docglean.operators.ordered import (
    preceding_max,
    in_order,
    preceding_min,
    running_sum,
)
from docglean.scratch import checkpoint, materialize_to_parquet

# Bounds the row size per key and the comparisons per query. Does not affect results.
LISTED_POINTS = 128


def dominance_aggregate(
    queries: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each query, aggregate same-key points with a higher ``rank`` and no later ``time``.

    Ranks are non-negative integers, and points also have a ``value``. Adds ``points`` (the count),
    ``earliest_time`` and ``highest_value`` to ``queries``, which must be distinct. Null times
    sort first.
    """
    points = checkpoint(points)
    dominating_expr = (
        "filter(_listed, p -> p.rank > rank AND (p.time <= time OR p.time IS NULL))"
    )
    top_point_results = materialize_to_parquet(
        queries.join(
            _top_points_per_key(points, keys).hint("merge"), list(keys), "left"
        )
        .withColumn("_beating", F.expr(dominating_expr))
        .selectExpr(
            *queries.columns,
            "bigint(coalesce(array_size(_beating), 0)) AS points",
            "array_min(_beating.time) AS earliest_time",
            "array_max(_beating.value) AS highest_value",
            "coalesce(rank < _cut_at, false) AS _beyond_list",
        )
    )
    unresolved = top_point_results.filter("_beyond_list").select(*queries.columns)
    resolved = top_point_results.filter("NOT _beyond_list").drop("_beyond_list")
    return resolved.unionByName(_aggregate_by_dyadic_cell(unresolved, points, keys))


def _top_points_per_key(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's top points as ``_listed``, with cutoff rank ``_cut_at`` if it is full."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("rank")))
    top_points = points.withColumn("_place", row_number).filter(
        F.col("_place") <= LISTED_POINTS
    )
    points_by_key = top_points.groupBy(*keys).agg(
        F.collect_list(F.struct("rank", "time", "value")).alias("_listed"),
        F.when(F.count("*") == LISTED_POINTS, F.min("rank")).alias("_cut_at"),
    )
    # AQE cannot split a skewed join when one side comes directly from an aggregate.
    return checkpoint(points_by_key)


def _aggregate_by_dyadic_cell(
    queries: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    query_keys = materialize_lookup(queries.select(*keys).distinct())
    points = points.join(query_keys, list(keys), "left_semi")
    max_ranks = materialize_lookup(
        points.groupBy(*keys).agg(F.max("rank").alias("_top"))
    )
    query_cells = queries.join(max_ranks, list(keys), "left").selectExpr(
        *queries.columns,
        "true AS _is_query",
        f"explode_outer({_dyadic_cells(0, '_top')}) AS _cell",
    )
    point_cells = points.selectExpr(
        *keys,
        "time",
        "value",
        "false AS _is_query",
        f"explode({_dyadic_cells(1, 'rank')}) AS _cell",
    )
    is_point = ~F.col("_is_query")
    running_aggregates = in_order(
        query_cells.unionByName(point_cells, allowMissingColumns=True),
        [*keys, "_cell"],
        ["time", "_is_query"],
        points=running_sum(is_point.cast("int")),
        earliest_time=preceding_min(F.when(is_point, F.col("time"))),
        highest_value=preceding_max("value"),
    )
    return (
        running_aggregates.filter("_is_query")
        .groupBy(*queries.columns)
        .agg(
            F.sum("points").alias("points"),
            F.min("earliest_time").alias("earliest_time"),
            F.max("highest_value").alias("highest_value"),
        )
    )


def _dyadic_cells(bit_value: int, max_rank: str) -> str:
    """Build SQL for an array with a cell per rank bit equal to ``bit_value``, up to ``max_rank``.

    A cell's ID is its lowest rank: the bits above that bit, then a 1, then zeros.
    """
    bits = f"filter(sequence(0, length(bin({max_rank})) - 1), bit -> getbit(rank, bit) = {bit_value})"
    cells = f"transform({bits}, bit -> shiftleft(shiftright(rank, bit) | 1, bit))"
    return f"filter({cells}, cell -> cell <= {max_rank})"
