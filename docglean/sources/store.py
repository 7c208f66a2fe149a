"""Versioned Parquet output tables with atomic replace and upsert.

Every write goes to a new numbered folder and becomes visible only once its commit marker exists. A
job that fails mid-write therefore leaves the last committed table readable, and no files are ever
overwritten or deleted. Concurrent writes to the same table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docglean.operators.joins import broadcast_if_small, fits_broadcast, total_bytes
from docglean.operators.partitions import repartition_by_keys, estimate_sort_partitions
from docglean.parallel import run_concurrently
from docglean.sources.paths import HadoopPath

COMMIT_MARKER = "_COMMITTED"
MAX_PENDING_CHANGES = 16
KEY_BUCKETS = 256

# A version's folder name encodes its number, attempt ID, write type and optional load ID.
_VERSION_NAME_PATTERN = re.compile(
    r"v(\d+)-[0-9a-f]+\.(?:(full)|changes|since(\d+))\.?([\w-]*)"
)

Selection = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    """A write that supersedes earlier versions from ``since`` on; 0 marks a full snapshot."""

    number: int
    since: int
    load: str
    name: str
    path: str


class VersionedFolder:
    """Manages the numbered table versions under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopPath(spark, path)
        self.path = self.root.uri

    def newest(self, load: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by load ID."""
        attempts = (
            attempt for attempt in self._attempts() if load in (None, attempt.load)
        )
        return next(filter(self._is_complete, attempts), None)

    def current(self) -> list[Version]:
        """Return the active versions, oldest first. All other versions are obsolete."""
        versions = []
        for attempt in self._attempts():
            if (
                not versions or attempt.number < versions[-1].since
            ) and self._is_complete(attempt):
                versions.append(attempt)
        return versions[::-1]

    def commit(
        self, write_fn: Callable[[Version], None], since: int | None = 0, load: str = ""
    ) -> Version:
        """Write the next version with ``write_fn``, then create its commit marker.

        The new version supersedes those from ``since`` on, or is appended if ``since`` is None.
        """
        if not re.fullmatch(r"[\w-]*", load, re.ASCII):
            raise ValueError(
                f"A load's name may hold only letters, digits, - and _: {load!r}"
            )
        number = latest.number + 1 if (latest := self.newest()) else 1
        write_type = {None: "changes", 0: "full"}.get(since, f"since{since}")
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}.{write_type}.{load}".removesuffix(
            "."
        )
        version = self._version(_VERSION_NAME_PATTERN.fullmatch(name))
        write_fn(version)
        self.root.touch(f"{name}/{COMMIT_MARKER}")
        return version

    def _attempts(self) -> Iterator[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, self.root.names()))
        return reversed(sorted(map(self._version, matches)))

    def _version(self, name: re.Match) -> Version:
        number, is_full, since, load = name.groups()
        since = 0 if is_full else int(since or number)
        return Version(int(number), since, load, name[0], f"{self.path}/{name[0]}")

    def _is_complete(self, version: Version) -> bool:
        return self.root.exists(f"{version.name}/{COMMIT_MARKER}")


class StoredTable:
    """A Parquet table in a :class:`VersionedFolder`, which can be replaced or appended to.

    An append with a ``load`` ID is idempotent: it is skipped if that load is already committed, so
    replaying a batch has no effect. Without a ``schema`` the table is read-only.
    """

    _hidden: Sequence[StructField] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        rows = self._scan(self.versions.current())
        if "_deleted" in rows.columns:
            raise ValueError(
                f"{self.versions.path} holds merges; open it as a KeyedTable."
            )
        return rows

    def has_load(self, load: str) -> bool:
        """Return whether a write with this load ID has been committed."""
        return bool(load and self.versions.newest(load))

    def last_load(self) -> str:
        """Return the load ID of the latest commit, or an empty string if there is none."""
        return latest.load if (latest := self.versions.newest()) else ""

    def replace(self, rows: DataFrame, load: str = "") -> None:
        """Replace the table's contents with ``rows``."""
        self.versions.commit(partial(self._write, rows), load=load)

    def append(self, rows: DataFrame, load: str = "") -> None:
        """Append ``rows`` unless ``load`` has already been committed."""
        if not self.has_load(load):
            self.versions.commit(partial(self._write, rows), None, load)

    def compact(self) -> None:
        """Rewrite the table as one version, after which all older ones can be expired."""
        self.replace(self.read(), self.last_load())

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"There is no complete table in {self.versions.path}."
                )
            return self.spark.read.parquet(*paths)
        fields = [*self.schema, *self._hidden]
        if not paths:
            # Catalyst sees an empty relation, so it eliminates joins with a table not yet written.
            return (
                self.spark.range(1)
                .selectExpr(*(_cast("NULL", f) for f in fields))
                .limit(0)
            )
        return self.spark.read.schema(StructType(fields)).parquet(*paths)

    def _write(self, rows: DataFrame, version: Version) -> None:
        fields = [*self.schema, *self._hidden]
        rows.selectExpr(*(_cast(f"`{f.name}`", f) for f in fields)).write.parquet(
            version.path
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with a unique, non-null primary ``key``.

    A merge writes only the changed rows, which override older rows at read time. Files are sorted
    by bucket (``_part``), a hash of the first key column, so looking up a few keys reads only their
    buckets. When deltas accumulate, the latest are compacted into one. An older version is included
    only once they match its size, so a row is rewritten about once each time the table doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._hidden = StructType.fromDDL(
            "_part int, _version int, _deleted boolean"
        ).fields

    def read(
        self, keys_df: DataFrame | None = None, select: Selection | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally filtered by ``select``.

        With ``keys_df``, read only the buckets that hold its values of the first key column.
        """
        rows = self._newest_rows(self.versions.current(), keys_df, select)
        return rows.filter("NOT _deleted").drop("_part", "_version", "_deleted")

    def read_matching(self, scope: DataFrame) -> DataFrame:
        """Return the rows that match ``scope`` in a semi join on all of its columns."""
        return self.read(
            scope, lambda rows: rows.join(scope, scope.columns, "left_semi")
        )

    def later_than_stored(
        self, rows: DataFrame, order_cols: Sequence[str]
    ) -> DataFrame:
        """Return the ``rows`` that are new or sort after the stored row by ``order_cols``."""
        return self._compared_with_stored(rows, order_cols, ">")

    def earlier_than_stored(
        self, rows: DataFrame, order_cols: Sequence[str]
    ) -> DataFrame:
        """Return the ``rows`` that are new or sort before the stored row by ``order_cols``."""
        return self._compared_with_stored(rows, order_cols, "<")

    def merge(self, rows: DataFrame, load: str = "") -> None:
        """Upsert ``rows``, which must not contain duplicate keys."""
        if len(versions := self.versions.current()) > MAX_PENDING_CHANGES:
            self._join_newest(versions)
        self.append(rows, load)

    def replace_part(
        self, existing_df: DataFrame, rows: DataFrame, load: str = ""
    ) -> None:
        """Replace the stored subset ``existing_df`` with ``rows``, writing only the changes."""
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        old_df = existing_df.select(*self.key, values.alias("_old"))
        new_df = rows.select(*self.key, values.alias("_new"))
        changes_df = new_df.join(old_df, self.key, "full").filter(
            "_new IS DISTINCT FROM _old"
        )
        self.merge(
            changes_df.selectExpr(*self.key, "_new.*", "_new IS NULL AS _deleted"), load
        )

    def _part(self) -> Column:
        return F.pmod(F.hash(F.col(self.key[0]).cast("string")), F.lit(KEY_BUCKETS))

    def _newest_rows(
        self,
        versions: Sequence[Version],
        keys_df: DataFrame | None,
        select: Selection | None,
    ) -> DataFrame:
        in_buckets = F.lit(True)
        if versions and keys_df is not None:
            (buckets,) = keys_df.agg(F.collect_set(self._part())).first()
            # Legacy files written before bucketing have a null _part and are always read.
            in_buckets = F.expr(
                f"_part IS NULL OR _part IN ({', '.join(map(str, buckets or [-1]))})"
            )
        rows = self._scan(versions).filter(in_buckets)
        rows = select(rows).select(*rows.columns) if select else rows
        if deltas := versions[1:]:
            delta_df = (
                self._scan(deltas).filter(in_buckets).select(*self.key, "_version")
            )
            (size_bytes,) = delta_df.agg(total_bytes(delta_df)).first()
            if not fits_broadcast(delta_df, size_bytes):
                num_partitions = estimate_sort_partitions(
                    self.spark, self._scan(versions).filter(in_buckets).count()
                )
                rows, delta_df = repartition_by_keys(
                    rows, num_partitions, self.key
                ), repartition_by_keys(delta_df, num_partitions, self.key)
            join_conditions = [rows[name] == delta_df[name] for name in self.key]
            join_conditions.append(rows["_version"] < delta_df["_version"])
            rows = rows.join(
                broadcast_if_small(delta_df, size_bytes), join_conditions, "left_anti"
            )
        return rows

    def _join_newest(self, versions: Sequence[Version]) -> None:
        sizes = [self.versions.root.size_of(version.name) for version in versions]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = versions[next(start_indices, -2) :]
        rows = self._newest_rows(to_compact, None, None).hint("rebalance", "_part")
        self.versions.commit(
            partial(self._write, rows), to_compact[0].since, self.last_load()
        )

    def _compared_with_stored(
        self, rows: DataFrame, order_cols: Sequence[str], op: str
    ) -> DataFrame:
        stored_df = self.read(rows).select(
            *self.key, F.struct(*order_cols).alias("_stored")
        )
        joined_df = rows.withColumn("_given", F.struct(*order_cols)).join(
            stored_df, self.key, "left"
        )
        return joined_df.filter(f"_stored IS NULL OR _given {op} _stored").select(
            *rows.columns
        )

    def _write(self, rows: DataFrame, version: Version) -> None:
        deleted = F.col("_deleted") if "_deleted" in rows.columns else F.lit(False)
        metadata = {
            "_part": self._part(),
            "_version": F.lit(version.number),
            "_deleted": deleted,
        }
        # A tombstone is needed only while an older version may contain the row.
        output_df = rows.withColumns(metadata).filter(
            ~F.col("_deleted") | F.lit(version.since > 1)
        )
        super()._write(output_df.sortWithinPartitions("_part"), version)


def _cast(value: str, field: StructField) -> str:
    return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"


def publish_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Replace the table ``<output_dir>/<name>`` for each name, and return the tables as stored."""

    def publish_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{name}", tables[name].schema)
        table.replace(tables[name])
        return table.read()

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(publish_table, name) for name in tables)),
        )
    )
