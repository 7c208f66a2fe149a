"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from docglean.scratch import checkpoint_with_metric

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 20_000
_BYTES_PER_VALUE = 24


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows`` in bytes."""
    size_exprs = (
        _size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _size_expr(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case StructType():
            payload_size = " + ".join(
                _size_expr(f"{value}.`{field.name}`", field.dataType) for field in kind
            )
        case ArrayType(elementType=element_type):
            payload_size = f"aggregate({value}, 0L, (sum, each) -> sum + {_size_expr('each', element_type)})"
        case MapType(keyType=key_type, valueType=value_type):
            entries_type = ArrayType(
                StructType().add("key", key_type).add("value", value_type)
            )
            payload_size = _size_expr(f"map_entries({value})", entries_type)
        case _:
            payload_size = "0"
    return f"{_BYTES_PER_VALUE}L + coalesce({payload_size}, 0)"


def fits_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    """Return whether the size fits the broadcast limit. False if auto-broadcast is disabled."""
    broadcast_disabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] == "-"
    )
    return not broadcast_disabled and size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` allows, otherwise a sort-merge join.

    Without a hint, Spark would decide based on the size of the compressed source files.
    """
    return F.broadcast(rows) if fits_broadcast(rows, size_bytes) else rows.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the right side of later joins once, and broadcast it if it is small.

    A large lookup is shuffled. Adaptive query execution (AQE) can then split skewed partitions,
    which it cannot do when one side comes directly from an aggregate on the join keys.
    """
    return broadcast_if_small(*checkpoint_with_metric(rows, total_bytes(rows)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    drop_copies: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``rows`` to spread them across tasks.

    AQE splits join partitions by their size in bytes, which misses a key whose small rows each
    match a large lookup row. Here the rows of a hot key are salted by the hash of ``spread_by``,
    and its ``lookup`` rows are replicated for each salt value. ``rows`` is read twice.
    With ``drop_copies``, ``lookup`` is also deduplicated by join key, reusing the join's shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows.")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A key outside the top num_partitions has at most an average partition's worth of rows and
    # needs no salt. This bounds the broadcast by the number of partitions.
    top_keys = (
        rows.groupBy(*keys)
        .count()
        .orderBy(F.desc("count"), *keys)
        .limit(num_partitions)
    )
    salt_counts = F.broadcast(
        top_keys.selectExpr(
            *keys, f"least(ceil(count / {rows_per_salt}), {num_partitions}) AS _shares"
        )
    )
    num_salts = F.expr("coalesce(_shares, 1)")
    salted_rows = rows.join(salt_counts, list(keys), "left").select(
        *rows.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(salt_counts, list(keys), "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    if drop_copies:
        replicated_lookup = replicated_lookup.dropDuplicates([*keys, "_salt"])
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
