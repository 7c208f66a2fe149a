"""A stream that checks incoming usage reports against the function catalogues."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import utc_date
from docglean.parallel import run_concurrently
from docglean.plans.usage.catalogue import Catalogues
from docglean.scratch import checkpoint
from docglean.sources.store import KeyedTable, StoredTable
from docglean.sources.usage import parse_report_lines
from docglean.streaming.base import TableStream

_TOTAL_KEY = ("product_id", "report_month", "function_name")


class MissingFunctionStream(TableStream):
    """Maintains monthly ``totals`` of unsupported function usage.

    Invalid lines are written to ``quarantined_lines``. All report IDs seen are kept in streaming
    state, so duplicates are dropped no matter how late they arrive.
    """

    source = "usage_reports"

    def __init__(
        self, spark: SparkSession, catalogues: Catalogues, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.catalogues = catalogues

    @cached_property
    def totals(self) -> KeyedTable:
        schema = """
            product_id bigint, report_month date, function_name string, reports bigint,
            runs bigint, credits decimal(38,6)"""
        return self.keyed_table("totals", schema, *_TOTAL_KEY)

    @cached_property
    def quarantine(self) -> StoredTable:
        schema = "report_id bigint, line_pos int, line string, problem string"
        return self.table("quarantined_lines", schema)

    def transform(self, rows: DataFrame) -> DataFrame:
        month = F.trunc(F.coalesce("usage_month", utc_date("received_at")), "month")
        reports = rows.select(
            "report_id", "product_id", month.alias("report_month"), "report_text"
        )
        return parse_report_lines(reports.dropDuplicates(["report_id"]))

    def write(self, batch: DataFrame, load: str) -> None:
        lines = checkpoint(batch)
        run_concurrently(
            self.spark,
            lambda: self._add_to_totals(lines.filter("problem IS NULL"), load),
            lambda: self.quarantine.append(lines.filter("problem IS NOT NULL"), load),
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _add_to_totals(self, lines: DataFrame, load: str) -> None:
        usage = lines.groupBy(*_TOTAL_KEY).agg(
            F.count_distinct("report_id").alias("reports"),
            F.sum("runs").alias("runs"),
            F.sum("credits").alias("credits"),
        )
        increments = checkpoint(self.catalogues.missing(usage))
        existing = self.totals.read_matching(increments.select(*_TOTAL_KEY))
        sums = (F.sum(name).alias(name) for name in ("reports", "runs", "credits"))
        self.totals.merge(
            increments.unionByName(existing).groupBy(*_TOTAL_KEY).agg(*sums), load
        )


def stream_missing_functions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update monthly totals of unsupported function usage as usage reports arrive."""
    catalogues = Catalogues.read(spark, data_dir)
    return MissingFunctionStream(spark, catalogues, output_dir).catch_up(
        data_dir, landing_dir
    )
