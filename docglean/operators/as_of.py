"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docglean.operators.ordered import preceding_max, in_order


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Add the latest ``state_col`` value for each row's key at or before the row's ``time_col``.

    ``states`` must contain the join keys, ``time_col`` and ``state_col``. Ties on time resolve to
    the highest state, and rows with no prior state get null. Both sides are unioned into one
    ordered sequence, so a row never matches more than one state.
    """
    events = states.select(
        *keys, time_col, F.struct(time_col, state_col).alias("_state")
    )
    merged = events.unionByName(df, allowMissingColumns=True)
    merged = merged.withColumn("_is_row", F.isnull("_state"))
    matched = in_order(
        merged, keys, [time_col, "_is_row"], latest_state=preceding_max("_state")
    )
    return matched.filter("_is_row").select(*df.columns, f"latest_state.{state_col}")
