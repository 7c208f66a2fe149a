"""Usage reports: tab-separated profiles of the SQL functions that an account runs.

After the header, each line contains a function name, a run count and credits. Fields are never
trimmed or unquoted, because a padded or quoted name counts as a different name when porting it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, evaluate_once
from docglean.functions.text import WHITE_SPACE, body_text
from docglean.operators.partitions import repartition_small_scan
from docglean.sources.files import read_files
from docglean.sources.tables import read_table

_LINE_END_PATTERN = r"\r?\n"
_NON_BLANK_PATTERN = f"[^{WHITE_SPACE}]"
_RUNS_PATTERN = r"^\d{1,12}\z"
_CREDITS_PATTERN = r"^\d{1,12}(\.\d{1,6})?\z"


def parse_delimited(
    df: DataFrame, text_col: str, fields: Sequence[str], header: bool = True
) -> DataFrame:
    """Parse the tab-separated text in ``text_col`` into one row per non-blank line.

    Returns the other input columns, ``line_pos``, the raw ``line`` and its leading ``fields`` as
    strings. Missing fields are null. If ``header`` is true, the first line is skipped.
    """
    other_cols = [name for name in df.columns if name != text_col]
    lines = df.select(
        *other_cols,
        F.posexplode(F.split(text_col, _LINE_END_PATTERN)).alias("line_pos", "line"),
    )
    lines = lines.filter(
        F.col("line").rlike(_NON_BLANK_PATTERN) & (F.col("line_pos") >= int(header))
    )
    return lines.withColumn("_fields", evaluate_once(F.split("line", "\t"))).selectExpr(
        *lines.columns,
        *(f"get(_fields, {i}) AS `{name}`" for i, name in enumerate(fields)),
    )


def parse_report_lines(reports: DataFrame) -> DataFrame:
    """Parse each report line into ``function_name``, ``runs``, ``credits`` and ``problem``.

    ``problem`` is ``short_line``, ``no_name``, ``bad_runs``, ``bad_credits``, or null for a valid
    line. ``reports`` must already be deduplicated.
    """
    lines = parse_delimited(
        reports, "report_text", ["function_name", "_runs", "_credits"]
    )
    numeric_fields = F.struct(
        _parse_number("_runs", _RUNS_PATTERN, "bigint").alias("runs"),
        _parse_number("_credits", _CREDITS_PATTERN, "decimal(18,6)").alias("credits"),
    )
    problem_sql = """
        CASE WHEN _credits IS NULL THEN 'short_line'
             WHEN function_name = '' THEN 'no_name'
             WHEN runs IS NULL THEN 'bad_runs'
             WHEN credits IS NULL THEN 'bad_credits' END"""
    parsed = lines.withColumn("_numbers", evaluate_once(numeric_fields)).select(
        "*", "_numbers.*"
    )
    return parsed.withColumn("problem", F.expr(problem_sql)).drop(
        "_runs", "_credits", "_numbers"
    )


def valid_lines(reports: DataFrame) -> DataFrame:
    """Return the report lines that have a function name and well-formed runs and credits."""
    return parse_report_lines(reports).filter("problem IS NULL").drop("line", "problem")


def extract_function_names(text_col: ColumnOrName = "report_text") -> Column:
    """Return an array of a report's non-empty function names, including those on invalid lines."""
    lines = F.filter(
        F.split(F.coalesce(text_col, F.lit("")), _LINE_END_PATTERN),
        lambda line, line_pos: (line_pos > 0) & line.rlike(_NON_BLANK_PATTERN),
    )
    return F.array_remove(
        F.transform(lines, lambda line: F.substring_index(line, "\t", 1)), ""
    )


def total_credits(credits_col: ColumnOrName = "credits") -> Column:
    """Return an aggregate expression for the exact sum of ``credits_col``, defaulting to 0."""
    return F.coalesce(F.sum(credits_col), F.lit(0)).cast("decimal(38,6)")


def read_reports(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Read and deduplicate reports from ``reports_dir`` if given, or else ``usage_reports``."""
    if reports_dir:
        reports = read_report_files(spark, reports_dir)
    else:
        reports = repartition_small_scan(
            read_table(spark, data_dir, "usage_reports"), "report_id"
        )
    return reports.dropDuplicates(["report_id"])


def read_report_files(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read ``<product_id>/<account_id>/<YYYY-MM>/<report_id>.tsv`` files under ``reports_dir``.

    Returns the columns of ``usage_reports``. An unparseable product or month directory name, such
    as ``unknown``, becomes null. Files without a numeric account ID and report ID are skipped.
    """
    files = read_files(spark, reports_dir, depth=3).withColumn(
        "part", F.split("path", "/")
    )
    reports = files.select(
        F.regexp_extract("file_name", r"^(\d+)\.tsv\z", 1)
        .try_cast("bigint")
        .alias("report_id"),
        F.expr("try_cast(part[1] AS bigint) AS account_id"),
        F.expr("try_cast(part[0] AS bigint) AS product_id"),
        F.expr("try_cast(part[2] AS date) AS usage_month"),
        F.col("modified_at").alias("received_at"),
        body_text("content").alias("report_text"),
    )
    return reports.dropna(subset=["report_id", "account_id"])


def _parse_number(text_col: str, pattern: str, data_type: str) -> Column:
    without_commas = F.replace(text_col, F.lit(","))
    return F.when(without_commas.rlike(pattern), without_commas.try_cast(data_type))
