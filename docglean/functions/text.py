"""Functions for string and binary columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this includes newlines and NBSP."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def first_token(text: ColumnOrName) -> Column:
    """Return the substring before the first ASCII space."""
    return F.substring_index(text, " ", 1)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only the letters A to Z, preserving the string length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase a string, with an ASCII fast path because Spark's Unicode tables load slowly."""
    has_non_ascii_upper = as_column(text).rlike(
        r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]"
    )
    return F.when(has_non_ascii_upper, F.lower(text)).otherwise(ascii_lower(text))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters, digits and underscores."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lower_case)


def default_if_empty(values: ColumnOrName, default: Column) -> Column:
    """Return the array, or ``[default]`` if it is null or empty."""
    return F.when(F.size(values) > 0, as_column(values)).otherwise(F.array(default))


def body_bytes(content: ColumnOrName) -> Column:
    """Return the response body, replacing null with empty bytes."""
    return F.coalesce(content, F.lit(b""))


def body_size(content: ColumnOrName) -> Column:
    """Return the length of a response body in bytes."""
    return F.length(body_bytes(content)).cast("bigint")


def body_digest(content: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a response body as lowercase hex."""
    return F.sha2(body_bytes(content), 256)


def body_text(content: ColumnOrName) -> Column:
    """Decode a response body as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(body_bytes(content).cast("string"))
