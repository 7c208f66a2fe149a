"""Exact similarity join on Jaccard distance, using recursive Voronoi partitioning.

Pivots partition a region into cells, and each set is assigned to the cell of its nearest pivot. By
the triangle inequality, a set can only have a match in another cell if that cell's pivot is at most
twice the join radius further away than its own. Such sets form the boundary *window* towards that
cell. Each cell, and each pair of opposing windows, becomes a new region, so every matching pair is
compared in exactly one region (Jacox and Samet, 2008; Silva and Reed, 2012).

Spark splits regions until each fits in a task, which then continues partitioning in memory. If the
pivots fail to shrink a region, such as a cluster of near-duplicates, it is hash-partitioned into
evenly sized cells instead.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.llm.batches import map_slices
from docglean.llm.columns import bind_once
from docglean.operators.joins import broadcast_if_small, salted_join, total_bytes
from docglean.operators.sets import union_all
from docglean.scratch import IntermediateTables, checkpoint_with_metric

SETS_PER_TASK = 2048
_ELEMENTS_PER_SET = 512
_MAX_PIVOTS = 16
_LOCAL_PIVOTS = 4
_LEAF_PAIRS = 256
# Widen windows by this tolerance so that floating-point rounding cannot drop a matching pair.
_EPSILON = 1e-9
# Join sides: a cell is self-joined, while a pair of windows is joined left to right.
_LEFT, _BOTH, _RIGHT = -1, 0, 1


def join_regions(
    members: DataFrame, threshold: Fraction, sets_per_task: int = SETS_PER_TASK
) -> DataFrame:
    """Link the sets within each region whose Jaccard similarity is at least ``threshold``.

    Each input row has a ``region``, a unique ``node``, a ``weight`` and distinct ``elements``.
    Instead of emitting pairs, this returns one row per node and region in which it has matches.
    ``links`` is the total weight of the node's neighbors in that region, and ``root`` is the
    smallest node in its connected component there.
    """
    members = members.selectExpr(
        "string(region)",
        "node",
        "weight",
        "elements",
        f"{_BOTH} AS side",
        "0D AS parent_load",
    )
    # A region's load is its size as a multiple of one task's capacity.
    set_load = F.least(
        F.ceil(F.size("elements") / _ELEMENTS_PER_SET) / sets_per_task, F.lit(0.25)
    )
    intermediates = IntermediateTables(members.sparkSession)
    small_regions = []
    while True:
        members = intermediates.write(members)
        oversized = (
            members.groupBy("region")
            .agg(
                F.sum(set_load).alias("load"),
                F.expr("min(side) + max(side) = 0 AS has_pairs"),
            )
            .filter("load > 1")
        )
        oversized, size_bytes = checkpoint_with_metric(
            oversized, total_bytes(oversized)
        )
        oversized = broadcast_if_small(oversized, size_bytes)
        small_regions.append(
            members.join(oversized, "region", "left_anti") if size_bytes else members
        )
        if not size_bytes:
            break
        members = _partition_by_pivot(
            members.join(oversized, "region").filter("has_pairs"), float(1 - threshold)
        )

    member = F.struct("node", "weight", "side", "elements")
    regions = (
        union_all(small_regions)
        .groupBy("region")
        .agg(F.collect_list(member).alias("members"))
    )
    local_join = partial(_join_in_memory, threshold=threshold)
    matches = map_slices(
        regions.select("members"), local_join, "node long, root long, links long"
    )
    return intermediates.finish(matches)


def _partition_by_pivot(members: DataFrame, radius: float) -> DataFrame:
    """Assign each member to its nearest pivot's cell and replicate it to its boundary windows."""
    n_cells = F.least(F.ceil(2 * F.col("load")), F.lit(_MAX_PIVOTS))
    # Empty pivots are equidistant from every set, so the hash tie-breaker determines the cell.
    is_stalled = (F.col("parent_load") > 0) & (2 * F.col("load") > F.col("parent_load"))
    pivot = F.when(is_stalled, F.array()).otherwise(F.col("elements"))
    pivots = (
        members.groupBy(
            "region", F.pmod(F.xxhash64("region", "node"), n_cells).alias("cell")
        )
        .agg(F.min_by(pivot, F.xxhash64("node", "region")).alias("pivot"))
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("pivot")).alias("pivots"))
    )

    def jaccard_distance(pivot: Column) -> Column:
        total_size = F.size(pivot) + F.size("elements")
        return bind_once(
            F.size(F.array_intersect(pivot, "elements")),
            lambda n: 1 - n / (total_size - n),
        )

    def build_sort_key(pivot: Column, cell: Column) -> Column:
        tie_breaker = F.xxhash64("region", "node", cell)
        return F.struct(
            jaccard_distance(pivot).alias("distance"), tie_breaker, cell.alias("cell")
        )

    with_pivots = salted_join(
        members, pivots, ["region"], ["node"], rows_per_salt=SETS_PER_TASK
    )
    with_pivots = with_pivots.withColumn(
        "cells", evaluate_once(F.sort_array(F.transform("pivots", build_sort_key)))
    )
    nearest = F.col("cells")[0]
    max_distance = nearest["distance"] + 2 * radius + _EPSILON
    windows = F.filter("cells", lambda cell: cell["distance"] <= max_distance)
    replicated = with_pivots.withColumn("other", F.explode(windows["cell"]))

    own_cell = nearest["cell"]
    other_cell = F.col("other")
    side = F.when(
        F.col("side") == _BOTH, F.sign(own_cell - other_cell).cast("int")
    ).otherwise(F.col("side"))
    cell_pair = F.when(side == _LEFT, F.concat_ws("-", own_cell, other_cell)).otherwise(
        F.concat_ws("-", other_cell, own_cell)
    )
    return replicated.select(
        F.concat_ws("/", "region", cell_pair).alias("region"),
        "node",
        "weight",
        "elements",
        side.alias("side"),
        F.col("load").alias("parent_load"),
    )


def _join_in_memory(regions: pa.Array, threshold: Fraction) -> np.ndarray:
    results = []
    for region in regions:
        *columns, elements = region.values.flatten()
        nodes, weights, sides = (column.to_numpy() for column in columns)
        space = SetSpace(elements, threshold)
        space.join(np.flatnonzero(sides != _RIGHT), np.flatnonzero(sides != _LEFT))
        for component in space.components():
            roots = np.full(len(component), nodes[component].min())
            links = [weights[space.linked[member]].sum() for member in component]
            results.append([nodes[component], roots, links])
    return np.hstack(results) if results else np.empty(0)


class SetSpace:
    """One region's sets encoded as bitsets, with an adjacency matrix of matches found so far."""

    def __init__(self, sets: pa.Array, threshold: Fraction):
        self.threshold = threshold
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self.linked = np.zeros((len(sets), len(sets)), bool)
        self._random = np.random.default_rng(0)
        # Elements unique to one set never contribute to an intersection, so they need no bit.
        _, element_ids, counts = np.unique(
            sets.flatten(), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[is_shared[element_ids]]
        bit_positions = (np.cumsum(is_shared, dtype=np.uint64) - 1)[
            element_ids[is_shared[element_ids]]
        ]
        self._bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(self._bits, (set_ids, bit_positions // 64), 1 << bit_positions % 64)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record all matches between two set index arrays, which must be identical or disjoint."""
        n_pairs = len(left) * len(right)
        if n_pairs <= _LEAF_PAIRS:
            return self._compare(left, right)
        pivots = self._random.choice(
            np.union1d(left, right), _LOCAL_PIVOTS, replace=False
        )
        (left_cells, left_in_window), (right_cells, right_in_window) = (
            self._place(set_ids, pivots) for set_ids in (left, right)
        )
        for i, j in itertools.product(range(len(pivots)), repeat=2):
            if i > j and left[0] == right[0]:
                continue
            left_subset = left[(left_cells == i) & left_in_window[j]]
            right_subset = right[(right_cells == j) & right_in_window[i]]
            has_shrunk = 2 * len(left_subset) * len(right_subset) <= n_pairs
            (self.join if has_shrunk else self._compare)(left_subset, right_subset)

    def components(self) -> Iterator[np.ndarray]:
        """Yield the connected components that contain at least two sets."""
        unvisited = self.linked.any(axis=1)
        while unvisited.any():
            prev_unvisited = unvisited.copy()
            frontier = [unvisited.argmax()]
            while len(frontier):
                unvisited[frontier] = False
                frontier = np.flatnonzero(self.linked[frontier].any(axis=0) & unvisited)
            yield np.flatnonzero(prev_unvisited & ~unvisited)

    def _place(
        self, set_ids: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's cell and, per pivot, a mask of sets in its cell or a window to it."""
        intersection, union = self._overlaps(pivots, set_ids)
        distances = 1 - intersection / union
        max_distance = distances.min(axis=0) + 2 * float(1 - self.threshold) + _EPSILON
        return distances.argmin(axis=0), distances <= max_distance

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        smaller, larger = sorted((left, right), key=len)
        if len(smaller):
            intersection, union = self._overlaps(smaller, larger)
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            is_match &= smaller[:, None] != larger
            (
                self.linked[np.ix_(smaller, larger)],
                self.linked[np.ix_(larger, smaller)],
            ) = (is_match, is_match.T)

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        right_bits = self._bits[right]
        intersection = [
            np.bitwise_count(right_bits & self._bits[i]).sum(axis=1) for i in left
        ]
        intersection = np.array(intersection, np.int64)
        return intersection, self.sizes[left, None] + self.sizes[right] - intersection
