"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table has a prime number of slots. Each shard has its own permutation of the slots, and
shards claim their next free slot in round-robin order. Slot counts therefore differ by at most one,
and adding or removing a shard reassigns few of the other shards' slots. Assigning a row takes one
hash and one lookup in the broadcast table.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docglean.llm.columns import pack_rows, unpack_rows

SHARDS = range(64)
TABLE_SLOTS = 65_537
# Cap the table size because it is broadcast, at two integers per slot.
MAX_TABLE_SLOTS = 2**22


def build_lookup_table(shards: Sequence[int], n_slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard for each slot. Use at least 100 slots per shard to limit reassignments."""
    if not 2 <= n_slots <= MAX_TABLE_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_TABLE_SLOTS}."
        )
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(
            "Shards must be distinct, at least one, and no more than the slots."
        )
    slot_to_shard = {}
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, permutation in itertools.islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shards: Sequence[int] = SHARDS,
    n_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based only on each row's ``keys``.

    Rows with equal keys go to the same shard, including null keys. Other columns are preserved
    regardless of their contents, and empty input produces empty output. No shuffle is required.
    """
    lookup_table = pa.table(
        {"slot": range(n_slots), "shard": build_lookup_table(shards, n_slots)}
    )
    lookup_df = df.sparkSession.createDataFrame(lookup_table, "slot int, shard int")
    hashed = pack_rows(df, slot=F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int"))
    return unpack_rows(
        hashed.join(F.broadcast(lookup_df), "slot"), slot="slot", shard="shard"
    )


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new directory as Parquet partitioned by ``shard``, and read it back.

    A shard that is too large for one task is split across multiple tasks and files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Generate a shard's slot permutation. ``n_slots`` is prime, so any stride covers all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    step = int.from_bytes(digest[8:16]) % (n_slots - 1)
    return ((offset + i * (step + 1)) % n_slots for i in range(n_slots))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
