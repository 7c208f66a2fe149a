"""Column functions. Each takes columns or column names and returns a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters and columns reference it.

    Catalyst inlines an expression into every filter pushed past it. Wrapping the expression in
    a generator blocks that predicate pushdown.
    """
    return F.explode(F.array(expr))
