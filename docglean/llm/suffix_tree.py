"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each state in the tree is a context of up to a few words with a next-token distribution. The root
has an empty context and holds add-one smoothed unigram probabilities for the corpus. A longer
context is pruned unless its distribution diverges from that of the context one word shorter. Each
token is scored in the state matching the longest suffix of the preceding words.

Training adds one level per pass over all texts, and each level is a table that scales with the
corpus. States are stored as log-probability deltas from their suffix, so a text's score is a sum
over its n-grams. The most frequent n-grams (the head) are broadcast, and the rest (the tail) are
looked up by bucket in the weights table. Words and n-grams are compared by their 64-bit hashes.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.llm.batches import hash_pairs, map_slices, utf8_bytes, window_hashes
from docglean.llm.columns import hint_shuffle_join
from docglean.scratch import IntermediateTables
from docglean.session import limit_python_batches

HEAD_SIZE = 2_000_000

# Sentinel hashes for the start and end tokens. The start token is a context but is never predicted.
_START, _END = 0, 1
_SLICE_BYTES = 6 * 1024 * 1024
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Hash words in chunks small enough to fit in the CPU cache.
_WORDS_PER_STEP = 8192
_TOKENS_PER_BUCKET = 500_000
_MIN_ANCHORS_PER_BUCKET = 16
# Cap Bloom filters at 16 MB. Beyond that, false positives increase, which only affects runtime.
_BLOOM_FILTER_WORDS = 2**21
_BLOOM_FILTER_SHIFTS = (14, 20, 26)
# Each lookup uses about 26 bytes of disk until its scoring pass finishes. A pass gets one lookup
# per few corpus tokens, with a minimum size so that startup overhead does not outweigh the savings.
_TOKENS_PER_LOOKUP = 3
_MIN_PASS_SIZE = 10_000_000
_KEYS_PER_BUCKET = 1_000_000
_ROWS_PER_BLOCK = 4096
_LOOKUP_RESULT_SCHEMA = pa.schema({"block": pa.int64(), "pack": pa.binary()})


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a suffix tree.

    A next token gets its own entry in a context of at most ``depth`` words if the resulting n-gram
    occurs at least ``least_count`` times, regardless of corpus size. All other tokens share the
    remaining probability mass in the same proportions as in the shorter context, and the whole
    distribution is smoothed towards that context with a pseudo-count of ``smoothing``. Every
    context with an entry is tested, and is retained if its count times the KL divergence between
    the two distributions is at least ``least_gain`` nats per entry.
    """

    depth: int = 3
    least_count: int = 4
    smoothing: float = 100.0
    least_gain: float = 2.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree.

    ``weights`` holds the ``key`` and ``count`` of each training token, state and entry, plus its
    per-occurrence contribution to the log10 probability: ``base`` in the root, relative to an
    out-of-vocabulary word, and ``shift`` in the deeper states.
    """

    weights: DataFrame
    tokens: int
    distinct_tokens: int
    depth: int

    @property
    def log_total(self) -> float:
        """log10 of the unigram denominator, which reserves one count for all unknown words."""
        return math.log10(self.tokens + self.distinct_tokens + 1)


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row, including duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. A null
    or empty text yields only the end token. With empty input, every token is out of vocabulary.
    """
    limit_python_batches(docs.sparkSession)
    texts = docs.select("text")
    scratch = IntermediateTables(docs.sparkSession)
    vocabulary = scratch.write(_count_tokens(texts))
    num_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    start_token = vocabulary.where(F.col("key") == _END).withColumn(
        "key", F.lit(_START)
    )
    frequent = vocabulary.union(start_token).where(
        F.col("count") >= settings.least_count
    )
    levels = [
        frequent.withColumn(
            "probability", (F.col("count") + 1) / (num_tokens + vocab_size + 1)
        )
    ]
    for depth in range(1, settings.depth + 1):
        counts = _count_sequences(
            texts, levels[-1], depth, num_tokens, settings.least_count
        )
        levels.append(scratch.write(_smooth(counts, levels[-1], settings.smoothing)))

    root = vocabulary.selectExpr(
        "key", "count", "log10(count + 1) AS base", "0D AS shift"
    )
    shifts = (
        df.withColumn("base", F.lit(0.0))
        for df in _compute_shifts(levels, settings, scratch)
    )
    weights = reduce(DataFrame.unionByName, shifts, root).groupBy("key", "count")
    weights = weights.agg(F.sum("base").alias("base"), F.sum("shift").alias("shift"))
    return SuffixTree(scratch.finish(weights), num_tokens, vocab_size, settings.depth)


def score_texts(
    docs: DataFrame, tree: SuffixTree, head_size: int = HEAD_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the log10 probability of the full text under the tree, ``base_score`` is the same
    under the root alone, and ``n_known`` is the number of in-vocabulary tokens. Null texts are
    treated as empty. Rows with null or duplicate ids are scored independently, other columns are
    ignored, and empty input gives empty output. At most ``head_size`` weights are broadcast, which
    affects performance but not the scores. The more lookups fall through to the weights table, the
    more passes scoring takes. Each pass frees its disk space before the next one starts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    limit_python_batches(spark)
    in_head = _in_head(tree.weights, head_size)
    tail_filter = _build_bloom_filter(tree.weights.where(~in_head))
    model = spark.sparkContext.broadcast(
        (*_as_arrays(tree.weights.where(in_head)), tail_filter)
    )
    max_ngram_size = tree.depth + 1

    def score_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        head_keys, slot_offsets, bases, shifts, tail_filter = model.value
        tokens, starts = _tokenize(texts)
        keys, positions = tokens, np.arange(len(tokens))
        shift, lookups = np.zeros(len(tokens)), []
        # Look up the n-grams starting at each token. An n-gram has no weight if it crosses a text
        # boundary or if its prefix has no weight.
        for depth in range(max_ngram_size):
            keys = _extend_ngram_keys(np.append(keys, _END)) if depth else keys
            head_indices = _find_key_positions(head_keys, slot_offsets, keys[positions])
            if not depth:
                base = bases[head_indices]
            shift[positions] += shifts[head_indices]
            is_active = head_indices >= 0
            rare = np.flatnonzero(~is_active)
            rare = rare[_might_contain(tail_filter, keys[positions[rare]])]
            lookups.append([positions[rare], keys[positions[rare]]])
            is_active[rare] = True
            positions = positions[is_active]
        rare_positions, rare = np.concatenate(lookups, axis=1)
        order = np.argsort(rare_positions)
        bounds = np.append(starts, len(tokens))
        return [
            doc_ids,
            np.diff(bounds) - 1,
            np.add.reduceat(base > 0, starts, dtype=np.int64),
            np.add.reduceat(base, starts),
            np.add.reduceat(shift, starts),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_positions[order], bounds), rare[order]
            ),
        ]

    schema = "doc_id long, n_tokens long, known long, base double, shift double, rare array<long>"
    num_passes = _estimate_num_passes(tree, in_head, tail_filter)
    scored = []
    for pass_index in range(num_passes):
        shard = texts.where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_passes)) == pass_index
        )
        head_scores = map_slices(
            shard if num_passes > 1 else texts, score_batch, schema
        )
        scratch = IntermediateTables(spark)
        extra_columns = {
            "row": F.monotonically_increasing_id(),
            "lookups": F.size("rare"),
        }
        scored.append(
            scratch.finish(
                _compute_scores(
                    scratch.write(head_scores.withColumns(extra_columns)), tree
                )
            )
        )
    return reduce(DataFrame.union, scored)


def _estimate_num_passes(
    tree: SuffixTree, in_head: Column, tail_filter: np.ndarray
) -> int:
    """Estimate the pass count from the training corpus's lookups, including false positives."""
    count_sums = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count"))))
        for condition in (in_head, ~in_head)
    )
    head_count, tail_count = tree.weights.agg(*count_sums).first()
    missing_count = max(0, tree.tokens * (tree.depth + 1) - head_count - tail_count)
    fill_ratios = np.bitwise_count(tail_filter.view(np.uint64)) / 64
    num_lookups = tail_count + missing_count * np.mean(
        fill_ratios ** len(_BLOOM_FILTER_SHIFTS)
    )
    return max(
        1,
        math.ceil(num_lookups / max(tree.tokens / _TOKENS_PER_LOOKUP, _MIN_PASS_SIZE)),
    )


def _compute_scores(head_scores: DataFrame, tree: SuffixTree) -> DataFrame:
    base_score = _add_rare_sum("base") - F.col("n_tokens") * tree.log_total
    return head_scores.join(
        hint_shuffle_join(_lookup_rare_weights(head_scores, tree.weights)),
        "row",
        "left",
    ).select(
        "doc_id",
        "n_tokens",
        _add_rare_sum("known").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + _add_rare_sum("shift")).alias("score"),
    )


def _add_rare_sum(name: str) -> Column:
    return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))


def _lookup_rare_weights(head_scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum over each row's ``rare`` keys to get ``rare_known``, ``rare_base`` and ``rare_shift``.

    Keys are packed and shuffled to their bucket of ``weights``. Each bucket emits packed partial
    sums, which are merged per block of rows. A partial sum holds base weights if its known-word
    count is positive, and shifts if it is zero.
    """
    (num_lookups,) = head_scores.agg(F.zeroifnull(F.sum("lookups"))).first()
    num_partitions = int(
        head_scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        num_partitions, (num_lookups + weights.count()) // _KEYS_PER_BUCKET
    )

    def build_requests(row_ids: pa.Array, rare_keys: pa.Array) -> list:
        keys = rare_keys.flatten().to_numpy()
        row_ids = np.repeat(row_ids.to_numpy(), rare_keys.value_lengths().to_numpy())
        return _pack_by((keys >> 32) % num_buckets, row_ids, keys)

    def lookup_bucket(requests: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        row_ids, keys = _unpack(requests["pack"], 2)
        indices = pd.Index(bucket_weights["key"].to_numpy()).get_indexer(keys)
        row_codes, row_ids = pd.factorize(row_ids[indices >= 0], sort=True)
        base, shift = (
            bucket_weights[name].to_numpy()[indices[indices >= 0]]
            for name in ("base", "shift")
        )
        known = np.bincount(row_codes[base > 0], minlength=2 * len(row_ids))
        sums = np.append(np.bincount(row_codes, base), np.bincount(row_codes, shift))
        row_ids, known, sums = (
            values[sums != 0] for values in (np.tile(row_ids, 2), known, sums)
        )
        packed = _pack_by(
            row_ids // _ROWS_PER_BLOCK, row_ids, known, sums.view(np.int64)
        )
        return pa.table(packed or [[], []], schema=_LOOKUP_RESULT_SCHEMA)

    def merge_partial_sums(block: pa.Table) -> pa.Table:
        row_ids, known, sums = _unpack(block["pack"], 3)
        (row_codes, row_ids), sums = pd.factorize(row_ids), sums.view(np.float64)
        partials = (known, sums * (known > 0), sums * (known == 0))
        known, base, shift = (np.bincount(row_codes, values) for values in partials)
        columns = [row_ids, known.astype(np.int64), base, shift]
        return pa.table(columns, ["row", "rare_known", "rare_base", "rare_shift"])

    requests = map_slices(
        head_scores.select("row", "rare"),
        build_requests,
        "bucket long, pack binary",
        _SLICE_BYTES,
    )
    bucketed_weights = weights.selectExpr(
        f"pmod(key >> 32, {num_buckets}) AS bucket", "key", "base", "shift"
    )
    return (
        requests.groupBy("bucket")
        .cogroup(bucketed_weights.groupBy("bucket"))
        .applyInArrow(lookup_bucket, "block long, pack binary")
        .groupBy("block")
        .applyInArrow(
            merge_partial_sums,
            "row long, rare_known long, rare_base double, rare_shift double",
        )
    )


def _pack_by(groups: np.ndarray, row_ids: np.ndarray, *values: np.ndarray) -> list:
    """Return the distinct groups and each group's ``row_ids`` and ``values`` serialized to bytes.

    Row ids are delta-encoded and each column is byte-transposed, so small integers produce long
    runs of zeros that compress well in a shuffle.
    """
    if not len(groups):
        return []
    codes, unique_groups = pd.factorize(groups)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_groups))), kind="stable"
    )
    chunks = np.split(
        np.column_stack([row_ids, *values])[order], np.cumsum(np.bincount(codes))[:-1]
    )
    for chunk in chunks:
        chunk[1:, 0] = np.diff(chunk[:, 0])
    return [unique_groups, [chunk.view(np.uint8).T.tobytes() for chunk in chunks]]


def _unpack(buffers: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Deserialize ``num_columns`` columns from buffers written by :func:`_pack_by`."""
    parts = [np.empty((0, num_columns), np.int64)]
    for buffer in buffers.to_pylist():
        records = (
            np.frombuffer(buffer, np.uint8)
            .reshape(8 * num_columns, -1)
            .T.copy()
            .view(np.int64)
        )
        records[:, 0] = np.cumsum(records[:, 0])
        parts.append(records)
    return np.concatenate(parts).T


def _in_head(weights: DataFrame, head_size: int) -> Column:
    """Return a predicate that selects at most ``head_size`` of the most frequent n-grams."""
    band = F.floor(8 * F.log2("count"))
    histogram = (
        weights.groupBy(band.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    tail_bands = histogram["band"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > head_size
    ]
    return band > int(tail_bands.max(initial=-1))


def _as_arrays(weights: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect weights into arrays of sorted keys, slot offsets, bases and shifts.

    Workers can unpickle these without this package and search them without building their own
    index. Position -1 is a sentinel with zero weights and a key that terminates every search.
    """
    head = weights.select("key", "base", "shift").toArrow()
    order = np.argsort(head["key"].to_numpy())
    sentinels = {"key": np.iinfo(np.int64).max, "base": 0.0, "shift": 0.0}
    keys, bases, shifts = (
        np.append(head[name].to_numpy()[order], sentinels[name]) for name in sentinels
    )
    slot_offsets = np.searchsorted(_slot_indices(keys, len(keys)), np.arange(len(keys)))
    return keys, slot_offsets.astype(np.int32), bases, shifts


def _slot_indices(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Map keys to ascending, equal-width slots. Keys are hashes, so each slot holds only a few."""
    return ((keys >> 32) + 2**31) * num_slots >> 32


def _find_key_positions(
    head_keys: np.ndarray, slot_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's index in the sorted keys from :func:`_as_arrays`, or -1 if missing."""
    positions = slot_offsets[_slot_indices(keys, len(slot_offsets))].astype(np.int64)
    pending = np.flatnonzero(head_keys[positions] < keys)
    while len(pending):
        positions[pending] += 1
        pending = pending[head_keys[positions[pending]] < keys[pending]]
    return np.where(head_keys[positions] == keys, positions, -1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens, _ = _tokenize(texts)
        return np.unique(tokens[tokens != _START], return_counts=True)

    counts = map_slices(texts, count_batch, "key long, count long", _SLICE_BYTES)
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_sequences(
    texts: DataFrame,
    prev_level: DataFrame,
    depth: int,
    total_tokens: int,
    min_count: int,
) -> DataFrame:
    """Count the n-grams of ``depth + 1`` tokens that occur at least ``min_count`` times.

    An n-gram's ``context`` and ``suffix`` are at least as frequent as the n-gram, so both are keys
    of ``prev_level``. Most candidates turn out to be rare, so they are shuffled as per-bucket
    arrays rather than individual rows.

    Hashes only compress when repeated, so candidates with the same *anchor* (partitioning key) are
    stored contiguously. The anchor is the context, or the suffix if the context is a hot key that
    would skew its bucket. If both are hot, the candidate's own key is used.
    """
    spark = texts.sparkSession
    frequent_filter = spark.sparkContext.broadcast(_build_bloom_filter(prev_level))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(8 * num_partitions, total_tokens // _TOKENS_PER_BUCKET)
    is_hot_key = F.col("count") > total_tokens / num_buckets / _MIN_ANCHORS_PER_BUCKET
    hot_key_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(prev_level.where(is_hot_key))
    )

    def count_candidates(texts: pa.Array) -> list:
        keys, _ = _tokenize(texts)
        in_same_text = keys[1:] != _START
        for _ in range(depth - 1):
            keys = _extend_ngram_keys(keys)
            in_same_text = in_same_text[:-1] & in_same_text[1:]
        maybe_frequent = _might_contain(frequent_filter.value, keys)
        positions = np.flatnonzero(
            in_same_text & maybe_frequent[:-1] & maybe_frequent[1:]
        )
        if not len(positions):
            return []
        ngram_keys = _extend_ngram_keys(keys)[positions]
        indices, counts = _sum_by_key(ngram_keys, np.ones(len(positions), np.int64))
        return [
            ngram_keys[indices],
            keys[positions[indices]],
            keys[positions[indices] + 1],
            counts.astype(np.int32),
        ]

    def bucket_candidates(texts: pa.Array) -> list:
        if not (candidates := count_candidates(texts)):
            return []
        keys, contexts, suffixes, counts = candidates
        not_hot = [
            ~_might_contain(hot_key_filter.value, hashes)
            for hashes in (contexts, suffixes)
        ]
        # Offset suffix anchors so they do not interleave with rows that use the same key as context.
        anchors = np.select(not_hot, [contexts, suffixes + 1], keys).view(np.uint64)
        order = np.argsort(anchors)
        bucket_ids = (anchors[order] >> 32) * num_buckets >> 32
        starts = _run_starts(bucket_ids)
        list_arrays = (
            _cut_at(values[order], starts) for values in (contexts, suffixes, counts)
        )
        return [bucket_ids[starts].view(np.int64), *list_arrays]

    def merge_counts(bucket: pa.Table) -> pa.Table:
        contexts, suffixes, counts = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("contexts", "suffixes", "counts")
        )
        keys = hash_pairs(contexts.view(np.uint64), suffixes.view(np.uint64)).view(
            np.int64
        )
        indices, counts = _sum_by_key(keys, counts)
        indices = indices[counts >= min_count]
        counts = counts[counts >= min_count]
        columns = [keys[indices], contexts[indices], suffixes[indices], counts]
        return pa.table(columns, ["key", "context", "suffix", "count"])

    schema = (
        "bucket long, contexts array<long>, suffixes array<long>, counts array<int>"
    )
    grouped = map_slices(texts, bucket_candidates, schema, _SLICE_BYTES).groupBy(
        "bucket"
    )
    return grouped.applyInArrow(
        merge_counts, "key long, context long, suffix long, count long"
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the total count for each distinct key, in unsigned key order."""
    order = np.argsort(keys.view(np.uint64))
    starts = _run_starts(keys[order])
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _cut_at(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` into a list array at the offsets in ``starts``, without copying."""
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _smooth(counts: DataFrame, prev_level: DataFrame, prior: float) -> DataFrame:
    """Add each entry's smoothed ``probability`` and its lower-order probability, ``expected``."""
    suffixes = prev_level.selectExpr("key AS suffix", "probability AS expected")
    contexts = prev_level.selectExpr("key AS context", "count AS context_count")
    entries = counts.join(hint_shuffle_join(suffixes), "suffix").join(
        hint_shuffle_join(contexts), "context"
    )
    smoothed = (F.col("count") + prior * F.col("expected")) / (
        F.col("context_count") + prior
    )
    return entries.withColumn("probability", smoothed)


def _compute_context_divergence(
    entries: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Compute each context's ``backoff`` weight and whether it ``diverges`` from its suffix.

    ``backoff`` is the log10 factor applied to the lower-order probability of tokens with no entry.
    """
    probability = F.col("probability")
    count = F.col("context_count")
    prior = settings.smoothing
    contexts = entries.groupBy("context", "context_count").agg(
        F.count("*").alias("entries"),
        F.sum("count").alias("listed"),
        F.sum("expected").alias("expected"),
        F.sum(probability * F.log(probability / F.col("expected"))).alias("divergence"),
    )
    # Unknown words always have some probability mass, but the subtraction can round it to zero.
    expected_residual = F.greatest(1 - F.col("expected"), F.lit(sys.float_info.epsilon))
    residual = (count - F.col("listed") + prior * expected_residual) / (count + prior)
    divergence = F.col("divergence") + residual * F.log(residual / expected_residual)
    return contexts.select(
        "context",
        "context_count",
        F.log10(residual / expected_residual).alias("backoff"),
        (count * divergence >= settings.least_gain * F.col("entries")).alias(
            "diverges"
        ),
    )


def _compute_shifts(
    levels: Sequence[DataFrame], settings: TreeSettings, scratch: IntermediateTables
) -> Iterator[DataFrame]:
    """Yield the ``key``, ``count`` and ``shift`` of the retained states and their entries.

    A state adds its backoff weight regardless of the next token, so each entry subtracts it.
    """
    states = None
    for entries in reversed(levels[1:]):
        contexts = _compute_context_divergence(entries, settings)
        is_retained = F.col("diverges")
        if states is not None:
            # Keep each deeper state's suffix (needed to reach it) and context (needed to match it).
            deeper_states = entries.join(
                hint_shuffle_join(states.selectExpr("context AS key")),
                "key",
                "left_semi",
            )
            required = deeper_states.selectExpr(
                "explode(array(context, suffix)) AS context", "true AS used"
            )
            contexts = contexts.join(
                hint_shuffle_join(required.distinct()), "context", "left"
            )
            is_retained |= F.isnotnull("used")
        states = scratch.write(
            contexts.where(is_retained).select("context", "context_count", "backoff")
        )
        yield states.toDF("key", "count", "shift")
        yield entries.join(hint_shuffle_join(states), "context").selectExpr(
            "key", "count", "log10(probability / expected) - backoff AS shift"
        )


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter on the ``key`` column, with each key's bits in one 64-bit word."""
    words = np.zeros(min(df.count() // 2 + 1, _BLOOM_FILTER_WORDS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_index = F.shiftrightunsigned("key", 32) % len(words)
    word_masks = (
        df.groupBy(word_index.alias("word"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership in the Bloom filter. False positives are possible."""
    words = bloom_filter[(keys >> 32).astype(np.uint32) % len(bloom_filter)]
    bits = (words >> (keys >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS)
    return reduce(np.bitwise_and, bits, 1).astype(bool)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and the start offset of each text."""
    encoded_texts = utf8_bytes(texts)
    # Dots are placeholders for start and end tokens. Padding keeps the last word's read in bounds.
    data = b"".join(
        [b" . ", b" . . ".join(encoded_texts).lower(), b" .", b" " * _SHORT_WORD_BYTES]
    )
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts, word_ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    )
    chunks = (
        slice(i, i + _WORDS_PER_STEP)
        for i in range(0, len(word_starts), _WORDS_PER_STEP)
    )
    tokens = np.concatenate(
        [_hash_words(data, word_starts[chunk], word_ends[chunk]) for chunk in chunks]
    )
    sizes = np.array([len(text) + len(b" . . ") for text in encoded_texts])
    text_starts = np.searchsorted(word_starts, np.cumsum(sizes) - sizes)
    tokens[text_starts], tokens[text_starts - 1] = _START, _END
    return tokens.view(np.int64), text_starts


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word. Short words use a vectorized hash of their length and two 8-byte integers."""
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = sizes.view(np.uint64)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")
        hashes = hash_pairs(hashes, uint64_view[starts + offset] & masks)
        hashes ^= hashes >> 32
    long_indices = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans
    ]
    return hashes


def _extend_ngram_keys(keys: np.ndarray) -> np.ndarray:
    """Combine the keys of consecutive n-grams into (n+1)-gram keys."""
    return window_hashes(keys.view(np.uint64), 2).view(np.int64)
