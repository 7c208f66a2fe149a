"""Ingest usage reports into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.store import StoredTable
from docglean.sources.usage import read_reports, parse_report_lines

_LINE_SCHEMA = """
    report_id bigint, line_pos int, account_id bigint, function_name string, run_count bigint,
    total_credits decimal(18,6)"""


def ingest_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to ``usage_lines`` and invalid lines to ``quarantined_lines``.

    Valid lines are written last, so a report in ``usage_lines`` is fully ingested and is not parsed
    again. The quarantine write skips reports already in that table, so a failure between the two
    writes causes no duplicates on retry. Returns the lines of both tables with their ``problem``.
    """
    spark = reports.sparkSession
    usage_table = StoredTable(spark, f"{output_dir}/usage_lines", _LINE_SCHEMA)
    quarantine = StoredTable(
        spark,
        f"{output_dir}/quarantined_lines",
        f"{_LINE_SCHEMA}, problem string, line string",
    )

    def exclude_ingested(table: StoredTable, df: DataFrame) -> DataFrame:
        return df.join(
            table.read().select("report_id").distinct(), "report_id", "left_anti"
        )

    lines = parse_report_lines(
        exclude_ingested(
            usage_table, reports.select("report_id", "account_id", "report_text")
        )
    )
    lines = checkpoint(
        lines.withColumnsRenamed({"runs": "run_count", "credits": "total_credits"})
    )
    quarantine.append(exclude_ingested(quarantine, lines.filter("problem IS NOT NULL")))
    usage_table.append(lines.filter("problem IS NULL"))
    return usage_table.read().unionByName(
        quarantine.read().drop("line"), allowMissingColumns=True
    )


def usage_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Load tab-separated usage reports into a typed table and quarantine invalid lines.

    The reports come from ``usage_reports``, or from the files under ``reports_dir``.
    """
    reports = read_reports(spark, data_dir, reports_dir)
    return ingest_reports(reports, output_dir or new_scratch_dir(spark, "usage"))
