"""Parse and compare library versions and release tags.

A version's *number* is its leading sequence of dot-separated numeric components, after an optional
``v``: ``1.10.2`` in ``v1.10.2rc1``. A tag is *final* if its number has no suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column

_VERSION_PATTERN = r"^v?(\d++(?:\.\d++)*+)"


def is_final(tag: ColumnOrName) -> Column:
    """Check whether a tag is a version number with no suffix."""
    return as_column(tag).rlike(_VERSION_PATTERN + r"\z")


def version_sort_key(
    version: ColumnOrName, max_components: int | None = None
) -> Column:
    """Return a string key that sorts and compares by version number, or null if there is none.

    Components compare as integers of any length and default to 0, so ``1.10`` is greater than
    ``1.9`` and ``1.2`` equals ``v1.2.0``. ``max_components`` limits the leading components used.
    """
    number = F.regexp_extract(version, _VERSION_PATTERN, 1)
    if max_components is not None:
        number = F.substring_index(number, ".", max_components)
    components = F.split(F.regexp_replace(number, r"(?:\.0++)++\z|\b0++", ""), r"\.")
    key = F.array_join(F.transform(components, _with_length_prefix), "")
    return F.when(as_column(version).rlike(_VERSION_PATTERN), key)


def _with_length_prefix(digits: Column) -> Column:
    """Prefix digits with their length, itself length-prefixed, so the strings sort numerically."""
    length = F.length(digits).cast("string")
    return F.concat(F.length(length).cast("string"), length, digits)
