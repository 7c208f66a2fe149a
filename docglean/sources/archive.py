"""The archive of runtime pages: raw bytes, stored once per product and file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.operators.joins import materialize_lookup
from docglean.operators.partitions import repartition_small_scan
from docglean.operators.sets import union_all
from docglean.scratch import materialize_to_parquet
from docglean.sources.files import read_files
from docglean.sources.paths import HadoopPath
from docglean.sources.store import StoredTable
from docglean.sources.tables import SCHEMAS, read_table

FILE_KEY = ("product_id", "file_name")


class PageArchive:
    """An append-only table of pages in ``folder``, combined with any ``inherited`` pages.

    Pages are stored in Parquet, because billions of small files would overwhelm a file system.
    ``inherited`` is an older, read-only archive: an ``archive_files`` table, or individual files
    from :func:`read_page_folders`. If a page is added there after it has been downloaded, the
    inherited copy takes precedence.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inherited: DataFrame | None = None
    ):
        names = HadoopPath(spark, folder).names()
        if any(name.isdigit() or name.endswith(".html") for name in names):
            raise ValueError(
                f"{folder} holds loose pages. Give it as pages_dir to take them over."
            )
        self._table = StoredTable(spark, folder, SCHEMAS["archive_files"])
        existing = self._table.read()
        self._inherited = existing.limit(0) if inherited is None else inherited
        self._hidden = existing.select(*FILE_KEY).join(
            self._inherited, list(FILE_KEY), "left_semi"
        )
        if self._table.versions.newest():
            self._hidden = materialize_lookup(self._hidden)

    def files(self) -> DataFrame:
        """Return ``product_id``, ``file_name``, ``modified_at`` and ``content`` for every page."""
        return union_all(self._parts().values())

    def files_by_origin(self) -> DataFrame:
        """Return all pages with an ``origin`` column: ``downloaded`` or ``inherited``."""
        sources = self._parts().items()
        return union_all(
            df.withColumn("origin", F.lit(origin)) for origin, df in sources
        )

    def files_to_parse(self) -> DataFrame:
        """Return all pages, repartitioned to use every core if the archive is small."""
        downloaded, inherited = self._parts().values()
        downloaded = repartition_small_scan(
            downloaded, *FILE_KEY, scan=self._table.read()
        )
        return downloaded.unionByName(repartition_small_scan(inherited, *FILE_KEY))

    def add(self, files: DataFrame) -> None:
        """Atomically append pages, which must not already be in the archive."""
        self._table.append(files)

    def _parts(self) -> dict[str, DataFrame]:
        downloaded = self._table.read().join(self._hidden, list(FILE_KEY), "left_anti")
        return {"downloaded": downloaded, "inherited": self._inherited}


def read_page_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages stored at ``<folder>/<product_id>/<file_name>`` as ``archive_files`` rows."""
    pages = read_files(spark, folder, depth=1).selectExpr(
        "try_cast(substring_index(path, '/', 1) AS bigint) AS product_id",
        "file_name",
        "modified_at",
        "content",
    )
    return pages.filter("product_id IS NOT NULL")


def read_stored_pages(
    spark: SparkSession,
    data_dir: str,
    pages_dir: str | None = None,
    required: bool = True,
) -> DataFrame:
    """Read the page files under ``pages_dir`` if given, otherwise the ``archive_files`` table.

    Individual files are read once and materialized to Parquet, so later column reads are cheap.
    """
    if pages_dir:
        return materialize_to_parquet(read_page_folders(spark, pages_dir))
    return read_table(spark, data_dir, "archive_files", required)
