"""Labels of runtimes: from the page ``15.4lts-ml.html`` to the variant ``15.4lts-ml-gpu``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column

# A base version: major.minor, then optional "lts" and "-ml". The pattern has finitely many
# matches, so cardinality is at most 96,800 variants per product and 24,200 per track, regardless
# of data volume. Windows and arrays over a product's variants rely on that bound.
BASE_VERSION_PATTERN = r"\d{1,2}\.\d{1,2}(lts)?(-ml)?"
GPU_SUFFIX = "-gpu"


def runtime_name(file_name: ColumnOrName) -> Column:
    """Derive the runtime name by removing every ``.html`` from an archived page's file name."""
    return F.replace(file_name, F.lit(".html"))


def base_version(runtime: ColumnOrName) -> Column:
    """Extract the first base version from a runtime name, or an empty string if there is none."""
    return F.regexp_extract(runtime, BASE_VERSION_PATTERN, 0)


def is_gpu(section: ColumnOrName) -> Column:
    """Check whether a section lists GPU cluster libraries. Returns false for null."""
    return as_column(section).contains("gpu").eqNullSafe(True)


def variant_label(base: ColumnOrName, section: ColumnOrName) -> Column:
    """Return the base version, with a ``-gpu`` suffix for GPU sections."""
    return F.concat(base, F.when(is_gpu(section), GPU_SUFFIX).otherwise(""))


def upgrade_track(variant: ColumnOrName) -> Column:
    """Return a variant's upgrade track: ``plain``, ``gpu``, ``ml`` or ``ml-gpu``."""
    return F.coalesce(
        F.regexp_substr(variant, F.lit(r"(?:ml-gpu|ml|gpu)\z")), F.lit("plain")
    )


def track_sort_keys(variant: ColumnOrName) -> list[Column]:
    """Return keys that sort a track's variants in upgrade order: ``9.3lts`` before ``10.0``."""
    major_minor = [
        F.regexp_extract(variant, r"(\d+)\.(\d+)", n).try_cast("int") for n in (1, 2)
    ]
    return [*major_minor, as_column(variant)]
