"""Filter a log table with wide rows by id, without shuffling the unselected rows.

Rows are first selected using only their small columns. The selected ids then filter a second scan,
so the large columns of all other rows are discarded in the task that read them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.operators.joins import fits_broadcast, total_bytes
from docglean.operators.keyed import last_per_key
from docglean.operators.partitions import repartition_small_scan
from docglean.scratch import checkpoint_with_metric

# Maximum Bloom filter size in 64-bit words (16 MB).
MAX_FILTER_WORDS = 2**21
_IDS_PER_BLOOM_WORD = 4


def prefilter_by_ids(df: DataFrame, ids: DataFrame, size_bytes: int) -> DataFrame:
    """Filter ``df`` to the ids in the single-column ``ids``, allowing false positives.

    Small id sets are broadcast, and large ones use a Bloom filter. Its false positive rate is about
    1% until it reaches its size limit, then rises gradually. ``ids`` is read twice.
    """
    (key,) = ids.columns
    if fits_broadcast(ids, size_bytes):
        return repartition_small_scan(
            df.join(F.broadcast(ids), key, "left_semi"), key, scan=df
        )
    return df.filter(_passes_bloom_filter(ids, key))


def drop_false_positives(
    prefiltered: DataFrame, ids: DataFrame, size_bytes: int
) -> DataFrame:
    """Drop false positives left by :func:`prefilter_by_ids`, ideally after reducing row size."""
    if fits_broadcast(ids, size_bytes):
        return prefiltered
    # Avoid a semi join: Catalyst would push it down to the scan and shuffle the wide rows.
    return prefiltered.join(ids.distinct().hint("merge"), ids.columns).select(
        *prefiltered.columns
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to exactly the ids in the single-column ``ids``, deduplicating by id."""
    ids, size_bytes = checkpoint_with_metric(ids, total_bytes(ids))
    deduplicated = prefilter_by_ids(df, ids, size_bytes).dropDuplicates(ids.columns)
    return drop_false_positives(deduplicated, ids, size_bytes).select(*df.columns)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. ``order_by`` must end with the id column."""
    latest = last_per_key(df.select(*keys, *order_by), keys, order_by)
    return filter_by_ids(df, latest.select(order_by[-1]))


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join wide ``rows`` to ``lookup`` when few of them are expected to match.

    A Bloom filter on the join key lets most unmatched rows bypass the join and its shuffle. Both
    sides are read more than once.
    """
    may_match = _passes_bloom_filter(lookup.select(key), key)
    joined = rows.filter(may_match).join(lookup.hint("merge"), key, "left")
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def _passes_bloom_filter(ids: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate. Each id sets three bits in one word, so a test is one lookup."""
    num_words = min(MAX_FILTER_WORDS, ids.count() // _IDS_PER_BLOOM_WORD + 1)
    word_index = F.expr(f"int(pmod(xxhash64({key}), {num_words}))")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(3))
    )
    zero_words = ids.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = (
        zero_words.union(ids.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = word_masks.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    )
    return bloom_filter.scalar()[word_index].bitwiseAND(mask) == mask
