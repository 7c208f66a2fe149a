"""Exact edit distance join that avoids an all-pairs comparison.

If a string is split into k + 1 segments, then after k edits at least one segment is unchanged and
close to its original position. Strings are therefore joined on segments, and the distance is only
computed for the resulting candidate pairs (Pass-Join; Li, Deng, Wang and Feng, 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    text_cols: tuple[str, str],
    max_distance: int,
) -> DataFrame:
    """Join rows with equal ``join_keys`` whose ``text_cols`` are within ``max_distance`` edits.

    Adds ``distance``, the Levenshtein distance in code points. A pair appears once per matching
    segment, so aggregate the result to deduplicate it.
    """
    left_col, right_col = text_cols
    num_segments = max_distance + 1
    start = f"_segment * _length div {num_segments}"
    width = f"(_segment + 1) * _length div {num_segments} - {start}"
    index_df = right.selectExpr(
        "*",
        f"length({right_col}) AS _length",
        f"explode(sequence(0, {max_distance})) AS _segment",
    ).selectExpr("*", f"substring({right_col}, {start} + 1, {width}) AS _piece")

    probes = ", ".join(f"struct{probe}" for probe in _segment_probes(max_distance))
    probe_df = (
        left.selectExpr(
            "*", f"inline(array({probes})) AS (_longer_by, _segment, _shift)"
        )
        .selectExpr("*", f"length({left_col}) - _longer_by AS _length")
        .filter(f"_length >= 0 AND {start} + _shift >= 0")
        .selectExpr(
            "*", f"substring({left_col}, {start} + _shift + 1, {width}) AS _piece"
        )
    )
    segment_keys = ["_length", "_segment", "_piece"]
    return (
        probe_df.join(index_df, [*join_keys, *segment_keys])
        .drop("_longer_by", "_shift", *segment_keys)
        .withColumn("distance", F.levenshtein(left_col, right_col))
        .filter(f"distance <= {max_distance}")
    )


def _segment_probes(max_distance: int) -> list[tuple[int, int, int]]:
    """List the (length difference, segment, shift) combinations at which a segment can match.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and the rest after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
