"""Compute monthly usage trends for each function across all accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.scratch import new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.usage import read_reports, total_credits, valid_lines

# 2 ** 14 registers give a standard error below 1%. Sketches of low-cardinality sets stay compact
# and nearly exact.
SKETCH_BITS = 14


def compute_usage_trend(reports: DataFrame) -> DataFrame:
    """Compute accounts, new accounts, runs, credits and growth in runs per function and month.

    Both window functions run over rows that are already aggregated by month.
    """
    dated_reports = reports.filter("usage_month IS NOT NULL")
    account_usage = (
        valid_lines(
            dated_reports.withColumn("usage_month", F.trunc("usage_month", "month"))
        )
        .groupBy("function_name", "account_id", "usage_month")
        .agg(F.sum("runs").alias("runs"), F.sum("credits").alias("credits"))
    )
    first_month = F.min("usage_month").over(
        Window.partitionBy("function_name", "account_id")
    )
    monthly = (
        account_usage.withColumn("is_new", F.col("usage_month") == first_month)
        .groupBy("function_name", "usage_month")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if("is_new").alias("new_accounts"),
            F.sum("runs").alias("runs"),
            total_credits().alias("credits"),
        )
    )
    month_index = F.year("usage_month") * 12 + F.month("usage_month")
    prev_month_window = (
        Window.partitionBy("function_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_runs = F.max("runs").over(prev_month_window)
    return monthly.withColumn(
        "runs_growth", F.try_divide(F.col("runs") - prev_runs, prev_runs)
    )


def function_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each function's monthly usage and month-over-month growth."""
    return compute_usage_trend(read_reports(spark, data_dir))


def account_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of accounts per function and month, including null months."""
    return (
        valid_lines(reports)
        .groupBy("function_name", F.trunc("usage_month", "month").alias("usage_month"))
        .agg(F.hll_sketch_agg("account_id", SKETCH_BITS).alias("sketch"))
    )


def reach(
    sketches: DataFrame, month_range: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate distinct ``accounts`` per function, over all time or an inclusive month range."""
    if month_range is not None:
        sketches = sketches.filter(F.col("usage_month").between(*month_range))
    estimated_accounts = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("function_name").agg(estimated_accounts.alias("accounts"))


def approx_function_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many accounts use each function, per month and overall.

    Overwrites the ``account_sketches`` table, which :func:`reach` can query for any month range.
    """
    sketches = publish_tables(
        output_dir or new_scratch_dir(spark, "reach"),
        account_sketches=account_sketches(read_reports(spark, data_dir)),
    )["account_sketches"]
    monthly = sketches.filter("usage_month IS NOT NULL").selectExpr(
        "function_name",
        "date_format(usage_month, 'yyyy-MM') AS period",
        "hll_sketch_estimate(sketch) AS accounts",
    )
    return monthly.unionByName(reach(sketches).withColumn("period", F.lit("all")))
