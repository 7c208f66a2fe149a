"""Rank each product's missing functions, plan their porting order and suggest typo corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import ascii_lower
from docglean.operators.cover import greedy_cover
from docglean.operators.keyed import first_per_key
from docglean.operators.ordered import group_sum, in_order, row_position, running_sum
from docglean.operators.spelling import edit_distance_join
from docglean.plans.usage.catalogue import Catalogues
from docglean.scratch import checkpoint
from docglean.sources.usage import read_reports, total_credits, valid_lines


def rank_missing(reports: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Rank each product's missing functions by credits and add their cumulative share."""
    usage = (
        valid_lines(reports)
        .groupBy("product_id", "function_name")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.sum("runs").alias("runs"),
            total_credits().alias("credits"),
        )
    )
    ranked = in_order(
        catalogues.missing(usage).selectExpr(
            "*", "-credits AS most_credits", "-runs AS most_runs"
        ),
        ["product_id"],
        ["most_credits", "most_runs", "function_name"],
        place=row_position(start=1),
        credits_so_far=running_sum("credits"),
        all_credits=group_sum("credits"),
    )
    cumulative_share = (
        "try_divide(double(credits_so_far), double(all_credits)) AS cumulative_share"
    )
    return ranked.selectExpr(*usage.columns, "place", cumulative_share)


def missing_function_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's missing functions by the credits that accounts spend on them."""
    return rank_missing(read_reports(spark, data_dir), Catalogues.read(spark, data_dir))


def plan_porting(reports: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Order missing functions by greedy set cover, covering the most new accounts at each step."""
    usage = (
        valid_lines(reports)
        .select("product_id", "account_id", "function_name")
        .distinct()
    )
    missing_usage = catalogues.missing(usage).selectExpr(
        "product_id AS problem", "account_id AS member", "function_name AS option"
    )
    steps = in_order(
        checkpoint(greedy_cover(missing_usage)).withColumn(
            "most_reached", -F.col("reached")
        ),
        ["problem"],
        ["most_reached", "option"],
        step=row_position(start=1),
        reached_so_far=running_sum("reached"),
        accounts=group_sum("reached"),
    )
    return steps.selectExpr(
        "problem AS product_id",
        "int(step) AS step",
        "option AS function_name",
        "reached AS new_accounts",
        "accounts - reached_so_far AS accounts_left",
    )


def porting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritise missing functions so every blocked account quickly gets at least one it needs."""
    return plan_porting(read_reports(spark, data_dir), Catalogues.read(spark, data_dir))


def suggest_names(
    reports: DataFrame, catalogues: Catalogues, max_distance: int
) -> DataFrame:
    """Match each missing name to the closest documented name within ``max_distance`` edits.

    Matching ignores ASCII case.
    """
    key_cols = ["product_id", "function_name"]
    missing = catalogues.missing(valid_lines(reports).select(*key_cols).distinct())
    documented = catalogues.names.withColumnRenamed("function_name", "suggestion")
    candidates = edit_distance_join(
        missing.withColumn("typed", ascii_lower("function_name")),
        documented.withColumn("meant", ascii_lower("suggestion")),
        ["product_id"],
        ("typed", "meant"),
        max_distance,
    )
    return first_per_key(
        candidates.drop("typed", "meant"), key_cols, ["distance", "suggestion"]
    )


def function_name_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest documented name for each unsupported function name."""
    catalogues = Catalogues.read(spark, data_dir)
    return suggest_names(read_reports(spark, data_dir), catalogues, max_distance)
