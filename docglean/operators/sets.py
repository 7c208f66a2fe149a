"""Set operations. Names are compared exactly, including case, whitespace and quotes."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName

# Membership labels for a comparison: both sides, left only, right only.
IN_BOTH = "common_functions"
LEFT_ONLY_LABEL = "unique_to_list1"
RIGHT_ONLY_LABEL = "unique_to_list2"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``rows``."""
    return rows.select(*keys).distinct()


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in both ``left`` and ``right``."""
    return distinct_keys(left, keys).intersect(right.select(*keys))


def subtract_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in ``left`` but not in ``right``."""
    return distinct_keys(left, keys).subtract(right.select(*keys))


def compare_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label every key from either side with its ``membership``, using a single shuffle."""
    tagged = left.selectExpr(*keys, "true AS _left").unionByName(
        right.selectExpr(*keys, "false AS _left")
    )
    membership = (
        F.when(F.bool_and("_left"), LEFT_ONLY_LABEL)
        .when(F.bool_or("_left"), IN_BOTH)
        .otherwise(RIGHT_ONLY_LABEL)
    )
    return tagged.groupBy(*keys).agg(membership.alias("membership"))


def compare_arrays(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two array columns and return a map from membership label to matching elements."""
    return F.map_from_arrays(
        F.lit([IN_BOTH, LEFT_ONLY_LABEL, RIGHT_ONLY_LABEL]),
        F.array(
            F.array_intersect(right, left),
            F.array_except(left, right),
            F.array_except(right, left),
        ),
    )
