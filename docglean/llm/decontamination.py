"""Detect short benchmark items inside long documents using MinHash containment search.

An item has leaked if a document contains a given fraction of its word shingles. Jaccard similarity
cannot detect this because the rest of the document dilutes the score. However, each of an item's
min-hashes is a random sample of its shingles, so the fraction found in a document estimates
containment regardless of document length.

1. Partition items by size, in powers of two. Each partition's bottom-k sketches are longer than the
   number of shingles a leaked item of that size can be missing, so there are no false negatives.
2. Sketch each document by keeping its hashes up to the highest min-hash of the partitions whose
   items it is large enough to contain.
3. Join the sketches on hash, then verify pairs with enough hits against the actual shingles.
   A Bloom filter selects the candidate documents to avoid shuffling the rest of the corpus.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.llm.columns import (
    bind_once,
    content_key,
    pack_rows,
    split_words,
    text_or_empty,
    unpack_rows,
    word_windows,
)
from docglean.operators.by_id import sparse_left_join
from docglean.operators.joins import materialize_lookup
from docglean.scratch import checkpoint, materialize_to_parquet

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# A leaked item shares at least this many min-hashes with the document, provided it has that many.
_MIN_SKETCH_HITS = 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``containment`` of each matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns and is deduplicated. Items shorter than
    ``shingle_words`` words must match in full. On either side, null texts and texts with no words
    never match, and long texts are not truncated. Documents are matched by text only, so null and
    duplicate ids are safe. Other columns pass through. If either input is empty, no leaks are
    reported.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1.")
    items = checkpoint(
        sketch_items(benchmark, shingle_words, Fraction(str(containment)))
    )
    partitions = (
        items.groupBy("width", "size_class")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        .collect()
    )
    packed_docs = pack_rows(
        docs, text=text_or_empty(), key=evaluate_once(content_key(text_or_empty()))
    )
    candidates = materialize_to_parquet(_candidates(packed_docs, items, partitions))

    def verify_candidates(shingles: Column) -> Column:
        def add_shared_count(item: Column) -> Column:
            shared_count = F.size(F.array_intersect(shingles, item["shingles"]))
            return item.withField("shared", shared_count)

        matches = F.filter(
            F.transform("items", add_shared_count), lambda x: x["shared"] >= x["needed"]
        )
        return F.transform(matches, _leak_struct)

    words = split_words(
        F.lower(F.when(F.isnotnull("items"), F.col("text"))), _NON_WORD_PATTERN
    )
    shingles = bind_once(
        words,
        lambda words: _shingles_for_all_widths(
            partitions, lambda n: word_windows(words, n, _join_words)
        ),
    )
    leaks = F.coalesce(F.sort_array(bind_once(shingles, verify_candidates)), F.array())
    return unpack_rows(sparse_left_join(packed_docs, candidates, "key"), leaks=leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks` and return the rest unchanged."""
    annotated_docs = find_leaks(
        pack_rows(docs, text=F.col("text")), benchmark, shingle_words, containment
    )
    return unpack_rows(annotated_docs.filter(F.size("leaks") == 0))


def sketch_items(
    benchmark: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Compute each item's shingles, size partition, sketch and minimum sketch hits for a leak."""

    def min_overlap(size: Column) -> Column:
        return F.ceil(
            size.cast("long") * containment.numerator / containment.denominator
        )

    words = split_words(F.lower(text_or_empty()), _NON_WORD_PATTERN)
    items = (
        benchmark.select("item_id", words.alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    windows = F.when(width < shingle_words, F.array("words")).otherwise(
        F.array_distinct(word_windows(F.col("words"), shingle_words, F.array))
    )
    items = items.select(
        "item_id", width.alias("width"), evaluate_once(windows).alias("windows")
    )

    size = F.size("windows")
    size_class = F.pow(F.lit(2), F.length(F.bin(size))).cast("long")
    sketch_size = (size_class - min_overlap(size_class) + _MIN_SKETCH_HITS).cast("int")
    hashes = F.sort_array(F.transform("windows", lambda window: F.xxhash64(window)))
    return items.select(
        content_key(F.to_json(F.struct("item_id", "windows"))).alias("item"),
        "item_id",
        "width",
        size_class.alias("size_class"),
        F.transform("windows", lambda window: _join_words(window)).alias("shingles"),
        min_overlap(size).alias("needed"),
        F.slice(hashes, 1, sketch_size).alias("sketch"),
        (F.least(size, sketch_size) - (size - min_overlap(size))).alias("needed_hits"),
    )


def _candidates(
    docs: DataFrame, items: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    """Collect the ``items`` with enough sketch hits per distinct text, omitting texts with none."""
    words = F.col("words")

    def build_sketch(width: int) -> Column:
        upper_bounds = [
            F.when(F.size(words) - (width - 1) >= partition.needed, partition.ceiling)
            for partition in partitions
            if partition.width == width
        ]
        hashes = word_windows(words, width, F.xxhash64)
        max_hash = F.array_max(F.array(*upper_bounds).cast("array<long>"))
        return bind_once(max_hash, lambda bound: F.filter(hashes, lambda h: h <= bound))

    tokenized_docs = docs.select(
        "key",
        evaluate_once(split_words(F.lower("text"), _NON_WORD_PATTERN)).alias("words"),
    )
    probes = tokenized_docs.select(
        "key",
        F.explode(_shingles_for_all_widths(partitions, build_sketch)).alias("hash"),
    )
    index = items.select(F.explode("sketch").alias("hash"), "item", "needed_hits")
    return (
        probes.join(materialize_lookup(index), "hash")
        .groupBy("key", "item", "needed_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter("hits >= needed_hits")
        .join(
            materialize_lookup(items.select("item", "item_id", "needed", "shingles")),
            "item",
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "needed", "shingles")).alias("items"))
    )


def _shingles_for_all_widths(
    partitions: Sequence[Row], shingle_fn: Callable[[int], Column]
) -> Column:
    """Concatenate the results of ``shingle_fn`` for each distinct item width into one array."""
    widths = sorted({partition.width for partition in partitions}) or [SHINGLE_WORDS]
    return F.concat(*map(shingle_fn, widths))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _leak_struct(item: Column) -> Column:
    containment = item["shared"] / F.size(item["shingles"])
    return F.struct(item["item_id"].alias("item_id"), containment.alias("containment"))
