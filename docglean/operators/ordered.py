"""Skew-resistant window functions for groups of any size.

``Window.partitionBy(key)`` sends a whole group to one task, and here one product, repository or
host may hold a third of the data. :class:`OrderedGroups` instead range-partitions the rows by key
and order into blocks of roughly equal size. It evaluates the window within each block and carries
partial aggregates, such as the running count, last value or maximum, across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.operators.joins import materialize_lookup
from docglean.operators.partitions import repartition_by_keys
from docglean.scratch import checkpoint_with_metric

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function evaluated in three phases.

    ``summarize`` computes a group's partial aggregate in one block, given the sort key. ``carry``
    derives a block's carry-in value from the partial aggregates of the group's blocks. ``finish``
    combines that value, which is null if there is none, with the window result within the block.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[ColumnOrName, WindowSpec], Column]
    finish: Callable[[ColumnOrName, WindowSpec], Column]


def row_position(start: int = 0) -> BlockWindowFunction:
    """Compute the row number within the group, as a ``bigint`` counted from ``start``."""
    return BlockWindowFunction(
        lambda order: F.count("*"),
        lambda partial_count, blocks: F.sum(partial_count).over(
            blocks.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry_in, rows: (
            F.zeroifnull(carry_in).cast("bigint")
            + F.row_number().over(rows)
            + (start - 1)
        ),
    )


def running_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Sum ``value`` up to and including the current row. Nulls count as 0."""
    return BlockWindowFunction(
        lambda order: F.sum(value),
        lambda partial_sum, blocks: F.sum(partial_sum).over(
            blocks.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry_in, rows: (
            F.zeroifnull(carry_in)
            + F.sum(F.zeroifnull(value)).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
        ),
    )


def group_sum(value: ColumnOrName) -> BlockWindowFunction:
    """Sum ``value`` over the whole group."""
    return BlockWindowFunction(
        lambda order: F.sum(value),
        lambda partial_sum, blocks: F.sum(partial_sum).over(
            blocks.rowsBetween(*_FULL_FRAME)
        ),
        lambda carry_in, rows: F.coalesce(
            carry_in, F.sum(value).over(rows.rowsBetween(*_FULL_FRAME))
        ),
    )


def preceding_max(value: ColumnOrName) -> BlockWindowFunction:
    """Compute the maximum non-null ``value`` over the preceding rows."""
    return _preceding_extremum(value, F.max, F.greatest)


def preceding_min(value: ColumnOrName) -> BlockWindowFunction:
    """Compute the minimum non-null ``value`` over the preceding rows."""
    return _preceding_extremum(value, F.min, F.least)


def lag_value(value: ColumnOrName) -> BlockWindowFunction:
    """Get ``value`` from the previous row, or null for a group's first row."""
    return _adjacent_value(value, F.max_by, F.lag)


def lead_value(value: ColumnOrName) -> BlockWindowFunction:
    """Get ``value`` from the next row, or null for a group's last row."""
    return _adjacent_value(value, F.min_by, F.lead)


def _preceding_extremum(
    value: ColumnOrName, agg_fn: Callable, combine_fn: Callable
) -> BlockWindowFunction:
    return BlockWindowFunction(
        lambda order: agg_fn(value),
        lambda extremum, blocks: agg_fn(extremum).over(
            blocks.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry_in, rows: combine_fn(
            carry_in, agg_fn(value).over(rows.rowsBetween(*_PRECEDING_FRAME))
        ),
    )


def _adjacent_value(
    value: ColumnOrName, boundary_fn: Callable, offset_fn: Callable
) -> BlockWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the block.
    wrapped = F.struct(as_column(value).alias("value"))
    return BlockWindowFunction(
        lambda order: boundary_fn(wrapped, order),
        lambda boundary_value, blocks: offset_fn(boundary_value).over(blocks),
        lambda carry_in, rows: F.coalesce(offset_fn(wrapped).over(rows), carry_in)[
            "value"
        ],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, in ascending ``order``, range-partitioned into balanced blocks."""

    blocked: DataFrame
    blocks: int
    keys: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        tasks: int | None = None,
        cut: bool = True,
    ) -> "OrderedGroups":
        """Range-partition ``rows`` into blocks. Ties in ``order`` are broken arbitrarily.

        The boundaries are sampled, so a checkpoint keeps them stable for downstream readers and
        task retries. Sampling recomputes the last stage of ``rows`` once. ``tasks`` sets the number
        of blocks and of sort tasks. If groups are known to be small, pass ``cut=False`` to skip
        range partitioning; no shuffle is then needed if each is already in a single partition.
        """
        if not cut:
            return cls(rows.withColumn("_block", F.lit(0)), 1, keys, order, tasks)
        repartition_args = [tasks, *keys, *order] if tasks else [*keys, *order]
        partitioned = rows.repartitionByRange(*repartition_args).withColumn(
            "_block", F.spark_partition_id()
        )
        blocked, max_block_id = checkpoint_with_metric(partitioned, F.max("_block"))
        return cls(blocked, (max_block_id or 0) + 1, keys, order, tasks)

    @property
    def rows(self) -> DataFrame:
        """The rows with all window columns added so far."""
        return self.blocked.drop("_block")

    def measure(self, **measures: BlockWindowFunction) -> "OrderedGroups":
        """Add a column for each window function. Later calls can reference these columns."""
        within_block = Window.partitionBy("_block", *self.keys).orderBy(*self.order)
        windowed = repartition_by_keys(
            self._with_carried(measures), self.tasks, ["_block", *self.keys]
        ).select(
            *self.blocked.columns,
            *(
                fn.finish(f"_{name}", within_block).alias(name)
                for name, fn in measures.items()
            ),
        )
        return replace(self, blocked=windowed)

    def _with_carried(self, measures: dict[str, BlockWindowFunction]) -> DataFrame:
        if self.blocks == 1:
            return self.blocked.selectExpr(
                "*", *(f"NULL AS _{name}" for name in measures)
            )
        # Only a block's first and last groups can span block boundaries, so at most two keys per
        # block are broadcast, and no other group is aggregated or shuffled.
        segmented = self.blocked.withColumn("_piece", F.struct("_block", *self.keys))
        block_bounds = segmented.groupBy("_block").agg(
            F.array(F.min("_piece"), F.max("_piece")).alias("ends")
        )
        boundary_segments = F.broadcast(
            block_bounds.select(F.explode("ends").alias("_piece"))
        )
        sort_key = F.struct(*self.order)
        partial_aggregates = (
            segmented.join(boundary_segments, "_piece", "left_semi")
            .groupBy("_piece")
            .agg(
                *(
                    fn.summarize(sort_key).alias(f"_{name}")
                    for name, fn in measures.items()
                )
            )
        )
        across_blocks = Window.partitionBy(
            *(f"_piece.{key}" for key in self.keys)
        ).orderBy("_piece")
        carry_in_values = partial_aggregates.withColumns(
            {
                f"_{name}": fn.carry(f"_{name}", across_blocks)
                for name, fn in measures.items()
            }
        )
        # Carry-in values can be arbitrarily large, so check their size before broadcasting.
        return segmented.join(materialize_lookup(carry_in_values), "_piece", "left")


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tasks: int | None = None,
    cut: bool = True,
    **measures: BlockWindowFunction,
) -> DataFrame:
    """Add window ``measures`` to ``rows``, partitioned by ``keys`` in ascending ``order``."""
    return OrderedGroups.of(rows, keys, order, tasks, cut).measure(**measures).rows
