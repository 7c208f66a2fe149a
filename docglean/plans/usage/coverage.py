"""Measure how much of a workload is supported by the product it may migrate to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.operators.as_of import as_of_join
from docglean.operators.keyed import last_per_key
from docglean.operators.ordered import in_order, row_position
from docglean.operators.sets import (
    common_keys,
    compare_arrays,
    compare_keys,
    subtract_keys,
)
from docglean.plans.usage.catalogue import Catalogues, catalogue_snapshots
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.usage import (
    extract_function_names,
    read_reports,
    total_credits,
    valid_lines,
)
from docglean.sources.web import LOG_ORDER, RecordedWeb

_FUNCTION_KEY = ("product_id", "function_name")


def compare_reports(
    reports: DataFrame, catalogues: Catalogues, output_dir: str
) -> DataFrame:
    """Compare the function names in each report with its product's catalogue.

    Overwrites the ``function_coverage`` and ``reports_without_catalogue`` tables and returns the
    former. Reports and catalogues are joined as one row each, so the exploded result is never
    shuffled.
    """
    reports = checkpoint(
        reports.select(
            "report_id", "product_id", extract_function_names().alias("used")
        )
    )
    matched = catalogues.attach(reports, spread_by="report_id")
    coverage = matched.select(
        "report_id",
        F.explode(compare_arrays("used", "documented")).alias("membership", "names"),
    ).selectExpr("report_id", "explode(names) AS function_name", "membership")
    reason = "coalesce(problem, if(product_id IS NULL, 'no_product', 'unknown_product')) AS reason"
    unmatched = (
        reports.join(catalogues.name_lists, "product_id", "left_anti")
        .join(catalogues.problems, "product_id", "left")
        .selectExpr("report_id", "product_id", reason)
    )
    tables = publish_tables(
        output_dir, function_coverage=coverage, reports_without_catalogue=unmatched
    )
    return tables["function_coverage"]


def function_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Compare the functions in each usage report with the catalogue of its product.

    The reports come from ``usage_reports``, or from the files under ``reports_dir``.
    """
    return compare_reports(
        read_reports(spark, data_dir, reports_dir),
        Catalogues.read(spark, data_dir),
        output_dir or new_scratch_dir(spark, "coverage"),
    )


def used_functions(reports: DataFrame) -> DataFrame:
    """Explode the reports that have a product into ``product_id`` and ``function_name`` rows."""
    with_product = reports.filter("product_id IS NOT NULL")
    return with_product.select(
        "product_id", F.explode(extract_function_names()).alias("function_name")
    )


def functions_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's documented functions that at least one report for that product uses."""
    used = used_functions(read_reports(spark, data_dir))
    return common_keys(used, Catalogues.read(spark, data_dir).names, _FUNCTION_KEY)


def unused_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's documented functions that no report for that product uses."""
    used = used_functions(read_reports(spark, data_dir))
    return subtract_keys(Catalogues.read(spark, data_dir).names, used, _FUNCTION_KEY)


def overall_function_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all reports with all catalogues to find the functions that no product supports."""
    used = read_reports(spark, data_dir).select(
        F.explode(extract_function_names()).alias("function_name")
    )
    return compare_keys(used, Catalogues.read(spark, data_dir).names, ["function_name"])


def compute_cost_coverage(reports: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Aggregate total and missing functions, runs and credits per account and product."""
    usage = (
        valid_lines(reports)
        .groupBy("account_id", *_FUNCTION_KEY)
        .agg(F.sum("runs").alias("runs"), F.sum("credits").alias("credits"))
    )
    totals = (
        catalogues.check(usage)
        .groupBy("account_id", "product_id")
        .agg(
            F.count("*").alias("functions"),
            F.count_if("is_missing").alias("missing_functions"),
            F.sum("runs").alias("runs"),
            F.expr("sum(if(is_missing, runs, 0)) AS missing_runs"),
            total_credits().alias("credits"),
            total_credits(F.expr("if(is_missing, credits, NULL)")).alias(
                "missing_credits"
            ),
        )
    )
    covered_share = "try_divide(double(credits - missing_credits), double(credits))"
    return totals.withColumn("covered_share", F.expr(covered_share))


def coverage_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each account's workload is supported, by functions, runs and credits."""
    return compute_cost_coverage(
        read_reports(spark, data_dir), Catalogues.read(spark, data_dir)
    )


def compare_historical_coverage(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each report's missing functions against the point-in-time and latest catalogues."""
    matched = as_of_join(
        reports.selectExpr(
            "report_id", "product_id", "received_at AS fetched_at"
        ).dropna(),
        snapshots,
        ["product_id"],
        "fetched_at",
        "response_id",
    )
    name_expr = "explode(documented) AS function_name"
    snapshot_names = snapshots.selectExpr(
        "product_id", "response_id", name_expr, "true AS known_then"
    )
    latest_names = last_per_key(snapshots, ["product_id"], LOG_ORDER).selectExpr(
        "product_id", name_expr, "true AS known_now"
    )
    used = valid_lines(reports).select("report_id", "function_name").distinct()
    return (
        matched.filter("response_id IS NOT NULL")
        .join(used, "report_id", "left")
        .join(snapshot_names, [*_FUNCTION_KEY, "response_id"], "left")
        .join(latest_names, list(_FUNCTION_KEY), "left")
        .groupBy("report_id", "response_id")
        .agg(
            F.expr("int(count(function_name)) AS functions"),
            F.expr("int(count(function_name) - count(known_then)) AS missing_then"),
            F.expr("int(count(function_name) - count(known_now)) AS missing_now"),
            F.expr("int(count_if(known_now AND known_then IS NULL)) AS closed_since"),
        )
    )


def coverage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's coverage as of when it was received, and the gaps closed since."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return compare_historical_coverage(
        read_reports(spark, data_dir), catalogue_snapshots(products, web)
    )


def rank_targets(reports: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Rank the products in each account's reports by their coverage of its total workload.

    Each candidate's catalogue is exploded and joined to the workload, rather than the reverse:
    a catalogue is limited to one page, while a large account has many functions and many products.
    """
    workloads = valid_lines(reports).groupBy("account_id", "function_name")
    workloads = checkpoint(workloads.agg(F.sum("credits").alias("credits")))
    function_counts = checkpoint(
        workloads.groupBy("account_id").agg(F.count("*").alias("functions"))
    )
    candidates = (
        reports.select("account_id", "product_id")
        .distinct()
        .join(function_counts, "account_id")
    )
    candidate_catalogues = catalogues.attach(
        checkpoint(candidates), spread_by="account_id"
    )
    coverage = (
        candidate_catalogues.withColumn("function_name", F.explode_outer("documented"))
        .join(workloads, ["account_id", "function_name"], "left")
        .groupBy("account_id", "product_id")
        .agg(
            F.count("credits").alias("covered_functions"),
            F.expr("max(functions) - count(credits) AS missing_functions"),
            total_credits().alias("covered_credits"),
        )
    )
    ranked = in_order(
        coverage.withColumn("most_credits", -F.col("covered_credits")),
        ["account_id"],
        ["most_credits", "missing_functions", "product_id"],
        place=row_position(start=1),
    )
    return ranked.selectExpr(*coverage.columns, "int(place) AS place")


def best_target_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's candidate products by how much of its workload they support."""
    return rank_targets(read_reports(spark, data_dir), Catalogues.read(spark, data_dir))
