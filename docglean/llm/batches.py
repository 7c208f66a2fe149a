"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, each at most ``slice_bytes`` or a single row.

    ``func`` takes one Arrow array per input column and returns one sequence of values per column
    of ``schema``, or an empty sequence if there are no output rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch, slice_bytes):
                if columns := list(func(*batch_slice.columns)):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def split_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice is at most ``slice_bytes`` or a single row."""
    if batch.nbytes <= slice_bytes or batch.num_rows == 1:
        yield batch
    else:
        midpoint = batch.num_rows // 2
        yield from split_batch(batch.slice(0, midpoint), slice_bytes)
        yield from split_batch(batch.slice(midpoint), slice_bytes)


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def word_hashes(text: bytes) -> np.ndarray:
    """Lowercase A to Z, split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining overlapping halves."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    return sliding_reduce(values.astype(np.uint64, copy=False), window_size, hash_pairs)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _GOLDEN_RATIO
    mixed ^= mixed >> 29
    mixed += second
    mixed *= _GOLDEN_RATIO
    return mixed
