"""Column expressions shared by the operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column

# Words are delimited by ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so ``columns`` can be added without name collisions."""
    aliased_columns = (value.alias(name) for name, value in columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_rows(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Flatten the struct created by :func:`pack_rows`, adding or replacing ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, as_column(value))
    return rows.select(row.alias("row")).select("row.*")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return F.transform(F.array(value), func)[0]


def split_words(text: ColumnOrName, delimiter_pattern: str = WORD_BREAK) -> Column:
    """Split text into an array of non-empty words, preserving order."""
    return F.array_remove(F.split(text, delimiter_pattern), "")


def word_windows(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each full sliding window of ``width`` words, in order."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: combine(word, *(words[i + j] for j in range(1, width))),
    )


def content_key(content: ColumnOrName) -> Column:
    """Hash text or bytes into a join key, using SHA-256 truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast."""
    return df.hint("merge")
