"""Cluster documents by the exact Jaccard similarity of their word shingle sets.

This uses the metric-space join in :mod:`docglean.llm.regions`. That join cannot run directly on the
whole corpus, because an unrelated text is at distance 1 from every pivot and so falls into every
window. The initial regions instead come from a prefilter with no false negatives.

Shingles are hashed into more partitions than two similar sets can differ in, so similar sets share
identical partitions, including one of each set's rarest. Sets connected by these partitions form a
region. Only sets assigned to a region are shuffled, and identical texts are deduplicated into one
set. Shingles are compared by their 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docglean.llm.batches import map_slices, utf8_bytes, window_hashes, word_hashes
from docglean.llm.columns import (
    WORD_CHARACTER,
    content_key,
    pack_rows,
    hint_shuffle_join,
    text_or_empty,
    unpack_rows,
)
from docglean.llm.regions import SETS_PER_TASK, join_regions
from docglean.operators.graphs import connected_components
from docglean.scratch import IntermediateTables

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The low bits of a signature store its level: the set was split into 2 ** level partitions.
_LEVEL_MASK = 0b111111
_PARTITIONINGS_TYPE = "array<struct<skip: int, signatures: array<long>>>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    task_sets: int = SETS_PER_TASK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to every document.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle. Two rows are linked if the Jaccard similarity of
    their full shingle sets is at least ``threshold``. ``component_id`` is the lowest ``doc_id`` in
    the connected component, or null if all its ids are null. Null texts and texts with no words are
    never linked; other duplicate rows are linked to each other. Other columns pass through, and
    empty input produces empty output.

    The result is exact at any threshold, but below about 0.7 the prefilter no longer separates
    unrelated texts.
    """
    sets = _link_shingle_sets(docs, shingle_words, threshold, task_sets)
    packed_docs = pack_rows(docs, own_id=F.col("doc_id"), key=content_key("text"))
    return unpack_rows(
        packed_docs.join(hint_shuffle_join(sets), "key", "left"),
        n_shingles=F.coalesce("size", F.lit(0)),
        component_id=F.coalesce("leader.doc_id", "own_id"),
        n_links=F.coalesce("links", F.lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each :func:`jaccard_join` component.

    Null ids sort last, and ties are broken by content hash. Texts with no words are always kept.
    """
    sets = _link_shingle_sets(docs, shingle_words, threshold, SETS_PER_TASK)
    has_words = text_or_empty().rlike(WORD_CHARACTER)
    sort_key = F.struct(F.isnull("doc_id"), "doc_id")
    packed_docs = pack_rows(
        docs.filter(has_words), rank=sort_key, key=content_key("text")
    )
    unique_docs = packed_docs.groupBy("key").agg(F.min_by("row", "rank").alias("row"))
    deduped_docs = unique_docs.join(
        hint_shuffle_join(sets.filter("key = leader.key")), "key", "left_semi"
    )
    return unpack_rows(deduped_docs).union(docs.filter(~has_words))


def _link_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: float, task_sets: int
) -> DataFrame:
    """Compute set ``size``, ``links`` and component ``leader`` per distinct text that has words."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    min_similarity = Fraction(str(threshold))
    scratch = IntermediateTables(docs.sparkSession)

    def compute_signatures(doc_ids: pa.Array, keys: pa.Array, texts: pa.Array) -> list:
        sets = [shingle_set(text, shingle_words) for text in utf8_bytes(texts)]
        partitionings = [
            compute_partition_signatures(hashes, min_similarity) for hashes in sets
        ]
        return [doc_ids, keys, [len(hashes) for hashes in sets], partitionings]

    def compute_shingles(*columns: pa.Array) -> list:
        sets = [shingle_set(text, shingle_words) for text in utf8_bytes(columns[-1])]
        return [*columns[:-1], [hashes.view(np.int64) for hashes in sets]]

    texts = docs.select(
        F.col("doc_id").cast("long"), content_key("text").alias("key"), "text"
    )
    sets = scratch.write(
        map_slices(
            texts,
            compute_signatures,
            f"doc_id long, key binary, size long, cuts {_PARTITIONINGS_TYPE}",
        )
        .filter("size > 0")
        .groupBy("key", "size")
        .agg(
            *map(
                F.expr,
                ["min(doc_id) AS doc_id", "count(*) AS weight", "first(cuts) AS cuts"],
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    regions = _assign_initial_regions(sets, scratch)
    assigned_sets = sets.select("node", "key", "weight").join(
        hint_shuffle_join(regions), "node"
    )
    members = map_slices(
        texts.dropDuplicates(["key"])
        .join(hint_shuffle_join(assigned_sets), "key")
        .select("region", "node", "weight", "text"),
        compute_shingles,
        "region long, node long, weight long, elements array<long>",
    )
    matches = join_regions(members, min_similarity, task_sets)

    components = connected_components(
        matches.groupBy("node").agg(F.sum("links").alias("links")),
        matches.selectExpr("node AS source", "root AS target"),
    )
    labelled_sets = scratch.write(
        sets.join(hint_shuffle_join(components), "node", "left").select(
            "key",
            "size",
            F.expr("weight - 1 + coalesce(links, 0) AS links"),
            F.coalesce("component", "node").alias("component"),
            F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "key").alias(
                "rank"
            ),
        )
    )
    leaders = scratch.write(
        labelled_sets.groupBy("component").agg(F.min("rank").alias("leader"))
    )
    return scratch.finish(
        labelled_sets.join(hint_shuffle_join(leaders), "component").drop(
            "component", "rank"
        )
    )


def _assign_initial_regions(sets: DataFrame, scratch: IntermediateTables) -> DataFrame:
    """Assign a ``region`` to each ``node`` sharing one of its rarest signatures with another."""
    partitionings = sets.select("node", F.inline("cuts"))
    signatures = partitionings.select(
        "node", "skip", F.explode("signatures").alias("signature")
    )
    shared_signatures = scratch.write(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))
    rare_signatures = scratch.write(
        signatures.join(hint_shuffle_join(shared_signatures), "signature")
        .groupBy("node", F.col("signature").bitwiseAND(_LEVEL_MASK), "skip")
        .agg(by_frequency["signature"].alias("parts"))
        .filter("size(parts) > skip")
        .selectExpr("node", "explode(slice(parts, 1, size(parts) - skip)) AS signature")
    )
    centres = scratch.write(
        rare_signatures.groupBy("signature").agg(F.min("node").alias("target"))
    )
    star_edges = rare_signatures.join(
        hint_shuffle_join(centres), "signature"
    ).selectExpr("node AS source", "target")
    edges = scratch.write(star_edges.filter("source != target").distinct())
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    return connected_components(nodes, edges).withColumnRenamed("component", "region")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    words = word_hashes(text)
    hashes = np.sort(window_hashes(words, min(shingle_words, len(words))))
    return hashes[_run_starts(hashes)]


def compute_partition_signatures(
    shingles: np.ndarray, threshold: Fraction
) -> list[dict]:
    """Return the partition signatures per level and how many of the most frequent to ``skip``.

    Two similar sets differ by at most ``(1 - threshold) / threshold`` times the smaller set's size,
    and are compared at the lowest level with enough partitions for that many differences. Each set
    is therefore partitioned at its own level and at the levels of any smaller sets it could match.
    """
    size = len(shingles)
    if not size:
        return []
    min_diff, max_diff = (
        n // threshold - n for n in (math.ceil(size * threshold), size)
    )
    partitionings = []
    for level in range(_min_level(min_diff), _min_level(max_diff) + 1):
        sums = np.add.reduceat(shingles, _run_starts(shingles >> 64 - level))
        diff_limit = min(max_diff, _level_capacity(level))
        if len(sums) <= diff_limit:
            # A similar set might match only on empty partitions, so add a shared sentinel signature.
            sums = np.append(sums, np.uint64(0))
        signatures = sums.view(np.int64) & ~_LEVEL_MASK | level
        partitionings.append(
            {"skip": max(0, len(sums) - diff_limit - 1), "signatures": signatures}
        )
    return partitionings


def _level_capacity(level: int) -> int:
    """Return the maximum differences allowed for ``2 ** level`` partitions, leaving headroom."""
    return 2**level * 3 // 4 - 8


def _min_level(differences: int) -> int:
    return next(
        level for level in range(4, 64) if _level_capacity(level) >= differences
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )
