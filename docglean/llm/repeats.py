"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a fixed-length byte string. Sharding documents arbitrarily would require merging every
pair of shards, so text is sharded by content instead. A window's *anchor* is its minimizer: the
minimum hash of its shorter substrings. A *piece* is a span of text whose windows share an anchor.
Identical windows have the same anchor, so:

* A piece with a unique anchor cannot contain a repeat, and its bytes need not be shuffled.
* The remaining pieces are shuffled by anchor and packed into shards. Each shard gets a suffix
  array, whose longest common prefixes (LCP) identify duplicate windows.
* Only shards that share an anchor need merging, which is done by binary search.

Anchors are used only for partitioning, so hash collisions affect performance but not correctness.
Duplicate pieces are shuffled once, with a count. A skewed anchor, with too many distinct pieces for
one task, is split by recursively searching those pieces with longer anchors.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.llm.batches import map_slices, sliding_reduce, utf8_bytes, window_hashes
from docglean.llm.columns import (
    bind_once,
    content_key,
    pack_rows,
    hint_shuffle_join,
    text_or_empty,
    unpack_rows,
)
from docglean.llm.suffix_arrays import group_windows, merge_windows
from docglean.operators.joins import broadcast_if_small, total_bytes
from docglean.scratch import IntermediateTables, checkpoint_with_metric

WINDOW_BYTES = 400
SHARD_BYTES = 256 * 1024
ANCHOR_LIMIT_BYTES = 4 * 1024 * 1024
_PIECE_WINDOWS = 4096


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    anchor_limit_bytes: int = ANCHOR_LIMIT_BYTES,
) -> DataFrame:
    """Add a ``repeats`` column with the sorted byte ranges covered by repeated windows.

    Each range has ``start`` and ``stop`` offsets into the UTF-8 text. Overlapping or adjacent
    ranges are merged. A window is repeated if it occurs at any other position, including in the
    same text or a duplicate row, and every occurrence is reported. Windows never span documents, so
    null texts and texts shorter than ``window`` bytes have no repeats. Long texts are not
    truncated. IDs are ignored, other columns are preserved, and empty input produces empty output.

    ``shard_bytes`` and ``anchor_limit_bytes`` limit memory per task without affecting the result.
    """
    if window < 1:
        raise ValueError("A window must hold at least one byte.")
    data = text_or_empty().cast("binary")
    packed = pack_rows(docs, key=content_key(data), data=data, copies=F.lit(1))
    intermediates = IntermediateTables(docs.sparkSession)
    finder = _RepeatFinder(window, max(1, window // 3), shard_bytes, anchor_limit_bytes)
    spans = finder.covered_ranges(packed.drop("row"), intermediates)
    ranges = F.sort_array(F.collect_list(F.struct("start", "stop")))
    repeats = intermediates.finish(
        spans.groupBy("key").agg(bind_once(ranges, _merge_ranges).alias("repeats"))
    )
    with_repeats = packed.join(hint_shuffle_join(repeats), "key", "left")
    return unpack_rows(with_repeats, repeats=F.coalesce("repeats", F.array()))


def drop_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated passages from ``text``, including any partially covered UTF-8 characters.

    Documents left empty or with only whitespace are dropped. Documents without repeats are returned
    unchanged, even if their text is null or empty.
    """
    with_repeats = find_repeats(pack_rows(docs, text=F.col("text")), window)
    has_repeats = F.size("repeats") > 0
    remaining_text = remove_byte_ranges("text", "repeats", whole_characters=True).cast(
        "string"
    )
    cleaned = with_repeats.withColumn(
        "text", F.when(has_repeats, remaining_text).otherwise(F.col("text"))
    )
    return unpack_rows(
        cleaned.filter(~has_repeats | F.col("text").rlike(r"\S")), text="text"
    )


def remove_byte_ranges(
    text: ColumnOrName, repeats: ColumnOrName, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` that fall outside the ranges in ``repeats``."""
    repeats = as_column(repeats)

    def extract_gaps(data: Column) -> Column:
        def slice_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _character_boundary(data, start, 1)
                stop = _character_boundary(data, stop, -1)
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(repeats["stop"], 0)
        return F.zip_with(
            starts, F.array_append(repeats["start"], F.octet_length(data)), slice_gap
        )

    return F.array_join(
        bind_once(text_or_empty(text).cast("binary"), extract_gaps), ""
    ).cast("binary")


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    is_continuation = [
        F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
    ]
    return F.coalesce(
        *(F.when(~flag, pos) for flag, pos in zip(is_continuation, candidates)), offset
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and stops must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["stop"] < right["start"], F.lit(True))

    first_spans = F.filter(ranges, lambda span, i: has_gap(F.get(ranges, i - 1), span))
    last_spans = F.filter(ranges, lambda span, i: has_gap(span, F.get(ranges, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows in texts with ``key``, ``data`` and ``copies`` (count) columns."""

    window: int
    anchor_bytes: int
    shard_bytes: int
    anchor_limit_bytes: int

    def covered_ranges(
        self, texts: DataFrame, intermediates: IntermediateTables
    ) -> DataFrame:
        """Return the ``key``, ``start`` and ``stop`` of each run of repeated windows."""
        pieces = intermediates.write(self._shared_pieces(texts, intermediates))
        slack = self.window - self.anchor_bytes
        skewed_anchors = (
            pieces.select("anchor", "key", "size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("total"))
            .filter((F.col("total") > self.anchor_limit_bytes) & F.lit(slack > 0))
        )
        skewed_anchors, size_bytes = checkpoint_with_metric(
            skewed_anchors, total_bytes(skewed_anchors)
        )
        skewed_anchors = broadcast_if_small(skewed_anchors, size_bytes)

        groups = (
            _sum_copies(
                pieces.join(skewed_anchors, "anchor", "left_anti"), "anchor", "key"
            )
            .groupBy("anchor")
            .agg(F.collect_list(F.struct("key", "data", "copies")).alias("pieces"))
        )
        runs = map_slices(
            groups.select("pieces"), self._runs, "key binary, start int, stop int"
        )
        if size_bytes:
            skewed_pieces = pieces.join(skewed_anchors, "anchor", "left_semi").select(
                "key", "data", "copies"
            )
            refined_finder = replace(self, anchor_bytes=self.window - slack // 8)
            runs = runs.union(
                refined_finder.covered_ranges(skewed_pieces, intermediates)
            )
        return pieces.join(
            hint_shuffle_join(intermediates.write(runs)), "key"
        ).selectExpr(
            "source AS key", "offset + start AS start", "offset + stop AS stop"
        )

    def _shared_pieces(
        self, texts: DataFrame, intermediates: IntermediateTables
    ) -> DataFrame:
        """Return each distinct text's pieces whose anchor occurs more than once in the corpus."""
        spans = intermediates.write(
            map_slices(
                texts.select("key", "data", F.col("copies").cast("long")),
                self._outlines,
                "key binary, copies long, anchor long, offset int, size int",
            )
        )
        anchor_counts = spans.groupBy("anchor").agg(F.sum("copies").alias("count"))
        shared_anchors = intermediates.write(
            anchor_counts.filter("count > 1").select("anchor")
        )
        candidate_spans = (
            spans.join(hint_shuffle_join(shared_anchors), "anchor", "left_semi")
            .groupBy("key")
            .agg(F.collect_set(F.struct("offset", "size", "anchor")).alias("outlines"))
        )

        def extract_pieces(data: Column) -> Column:
            return F.transform(
                F.sort_array("outlines"),
                lambda span: span.withField(
                    "data", F.substring(data, span["offset"] + 1, span["size"])
                ),
            )

        joined = _sum_copies(texts, "key").join(
            hint_shuffle_join(candidate_spans), "key"
        )
        piece_cols = F.inline(bind_once(F.col("data"), extract_pieces))
        pieces = joined.select(F.col("key").alias("source"), "copies", piece_cols)
        return pieces.withColumn("key", content_key("data"))

    def _outlines(self, keys: pa.Array, texts: pa.Array, copies: pa.Array) -> list:
        spans_per_text = [
            compute_piece_spans(text, self.window, self.anchor_bytes)
            for text in utf8_bytes(texts)
        ]
        text_ids = np.repeat(
            np.arange(len(keys)), [spans.shape[1] for spans in spans_per_text]
        )
        return [keys.take(text_ids), copies.take(text_ids), *np.hstack(spans_per_text)]

    def _runs(self, groups: pa.Array) -> list:
        return _search_pieces(groups, self.window, self.shard_bytes)


def _sum_copies(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy(*keys).agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )


def compute_piece_spans(text: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor, offset and size of each piece. Every window is in exactly one piece."""
    if len(text) < window:
        return np.empty((3, 0), np.int64)
    hashes = window_hashes(np.frombuffer(text, np.uint8), anchor_bytes).view(np.int64)
    anchors = sliding_reduce(hashes, window - anchor_bytes + 1, np.minimum)
    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    is_boundary[::_PIECE_WINDOWS] = True
    # Periodic text can repeat within a single piece. Split the piece where its anchor first
    # recurs, so that the anchor is counted twice.
    candidates = np.flatnonzero(
        is_boundary | (anchors == hashes[window - anchor_bytes :])
    )
    is_piece_start = is_boundary[candidates]
    is_piece_start[1:] |= is_piece_start[:-1].copy()
    offsets = candidates[is_piece_start]
    stops = np.concatenate((offsets[1:], [len(anchors)]))
    return np.array([anchors[offsets], offsets, stops - offsets + window - 1])


def _search_pieces(groups: pa.Array, window: int, shard_bytes: int) -> list:
    """Find runs of repeated windows, given one list of pieces per anchor."""
    keys, data, copies = groups.flatten().flatten()
    pieces = utf8_bytes(data)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(sizes) - sizes
    piece_anchor_ids = np.repeat(np.arange(len(groups)), groups.value_lengths())

    piece_ids = np.repeat(np.arange(len(pieces)), sizes - window + 1)
    starts = np.arange(len(piece_ids)) + piece_ids * (window - 1)
    shard_ids = offsets[piece_ids] // shard_bytes
    representatives = _find_window_representatives(
        text, starts, window, piece_anchor_ids[piece_ids], shard_ids
    )
    repeated = np.flatnonzero(
        np.bincount(representatives, copies.to_numpy()[piece_ids])[representatives] > 1
    )
    if not len(repeated):
        return []

    breaks = np.flatnonzero(
        (np.diff(repeated) > 1) | (np.diff(piece_ids[repeated]) > 0)
    )
    run_starts = repeated[np.append(0, breaks + 1)]
    run_ends = repeated[np.append(breaks, -1)]
    base_offsets = offsets[piece_ids[run_starts]]
    return [
        keys.take(piece_ids[run_starts]),
        starts[run_starts] - base_offsets,
        starts[run_ends] + window - base_offsets,
    ]


def _find_window_representatives(
    text: np.ndarray,
    starts: np.ndarray,
    width: int,
    anchor_ids: np.ndarray,
    shard_ids: np.ndarray,
) -> np.ndarray:
    """Map identical windows to one representative index. Anchor and shard IDs must be sorted."""
    representatives = np.empty_like(starts)
    merged_into = np.arange(len(starts))
    # Sorted distinct windows seen so far for the previous shard's last anchor.
    carryover = starts[:0]
    for low, high in pairwise(
        [0, *np.flatnonzero(np.diff(shard_ids)) + 1, len(starts)]
    ):
        shard = text[starts[low] : starts[high - 1] + width]
        distinct, local_representatives = group_windows(
            shard, starts[low:high] - starts[low], width
        )
        distinct, representatives[low:high] = (
            distinct + low,
            local_representatives + low,
        )
        if low and anchor_ids[low] == anchor_ids[low - 1]:
            has_same_anchor = anchor_ids[distinct] == anchor_ids[low]
            new_ids = distinct[has_same_anchor]
            merged, merged_into[new_ids] = merge_windows(
                text, starts, width, carryover, new_ids
            )
            distinct = np.concatenate((merged, distinct[~has_same_anchor]))
        carryover = distinct[anchor_ids[distinct] == anchor_ids[high - 1]]
    return merged_into[representatives]
