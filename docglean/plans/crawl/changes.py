"""Page version history and change prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import DAY, elapsed
from docglean.functions.text import body_digest
from docglean.operators.ordered import (
    OrderedGroups,
    lead_value,
    preceding_min,
    row_position,
    lag_value,
    running_sum,
)
from docglean.scratch import checkpoint, checkpoint_with_metric, new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import LOG_ORDER

HASHED_FEATURES = 2**8
# Floating-point sums vary slightly between runs, so weights are rounded for reproducibility.
WEIGHT_DECIMALS = 3


def successful_downloads(responses: DataFrame) -> OrderedGroups:
    """Return each URL's HTTP 200 responses in order, with a running count of ``changes``.

    Bodies are hashed during the scan to avoid shuffling them.
    """
    downloads = responses.filter("status = 200").select(
        "url", *LOG_ORDER, body_digest("content").alias("sha256")
    )
    ordered = OrderedGroups.of(downloads.distinct(), ["url"], LOG_ORDER)
    with_lag_lead = ordered.measure(
        sha256_before=lag_value("sha256"), next_at=lead_value("fetched_at")
    )
    return with_lag_lead.measure(
        changes=running_sum(F.expr("int(sha256 != sha256_before)"))
    )


def page_versions(responses: DataFrame) -> DataFrame:
    """Return one row per run of identical downloads. Reverted content counts as a new version."""
    return (
        successful_downloads(responses)
        .rows.groupBy("url", F.expr("int(changes) AS version_pos"), "sha256")
        .agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("responses"),
            F.max_by("next_at", F.struct(*LOG_ORDER)).alias("replaced_at"),
        )
    )


def page_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per page version to the ``page_versions`` table."""
    return publish_tables(
        output_dir or new_scratch_dir(spark, "page-versions"),
        page_versions=page_versions(read_table(spark, data_dir, "page_responses")),
    )["page_versions"]


def build_change_features(responses: DataFrame) -> DataFrame:
    """Build point-in-time features and a ``changed`` label for each download after a page's first."""
    history = successful_downloads(responses).measure(
        earlier=row_position(),
        previous_at=lag_value("fetched_at"),
        first_at=preceding_min("fetched_at"),
    )
    changed = F.expr("sha256 != sha256_before")
    days_since_fetch = elapsed("previous_at", "fetched_at") / DAY
    # Pages of the same type share a URL suffix, ignoring digits: 2025/r4.html and 2024/r9.html.
    url_pattern = F.regexp_replace(F.substring_index("url", "/", -2), r"\d+", "0")
    return history.rows.filter("earlier > 0").select(
        "url",
        "response_id",
        changed.alias("changed"),
        F.isnull("next_at").alias("is_last"),
        F.struct(
            url_pattern.alias("page_shape"),
            F.log1p(days_since_fetch).alias("log_days_unseen"),
            F.sqrt(days_since_fetch).alias("root_days_unseen"),
            F.log1p(elapsed("first_at", "previous_at") / DAY).alias("days_watched"),
            F.log1p(F.col("changes") - changed.cast("int")).alias("earlier_changes"),
            F.log("earlier").alias("earlier_downloads"),
        ).alias("known"),
    )


def predict_last_downloads(examples: DataFrame) -> DataFrame:
    """Score the latest downloads with a change ``probability``, training only on earlier ones.

    Regularization is stronger for smaller training sets. The model cannot be fitted unless both
    classes are present; the fallback assigns every page the smoothed historical change rate.
    """
    counts_expr = F.expr(
        "array(count_if(NOT is_last), count_if(changed AND NOT is_last))"
    )
    examples, (train_count, positive_count) = checkpoint_with_metric(
        examples, counts_expr
    )
    if positive_count in (0, train_count):
        smoothed_rate = (positive_count + 1) / (train_count + 2)
        return examples.filter("is_last").withColumn(
            "probability", F.lit(smoothed_rate)
        )

    feature_cols = examples.schema["known"].dataType.names
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    )
    vectors = hasher.transform(
        examples.selectExpr("*", "known.*", "double(changed) AS label")
    )
    regression = LogisticRegression(
        regParam=0.01 + 1 / train_count, maxIter=25, tol=1e-4
    )
    model = regression.fit(vectors.filter("NOT is_last"))
    weights = F.lit(model.coefficients.toArray().round(WEIGHT_DECIMALS))
    log_odds = F.aggregate(
        F.zip_with(
            vector_to_array("features"), weights, lambda value, weight: value * weight
        ),
        F.lit(round(model.intercept, WEIGHT_DECIMALS)),
        lambda acc, term: acc + term,
    )
    return vectors.filter("is_last").withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )


def forecast_changes(responses: DataFrame, output_dir: str) -> DataFrame:
    """Predict the ``probability`` that each page's latest download differs from the previous one.

    Overwrites the ``change_forecast_error`` table with the mean squared error of the model and of
    the best constant baseline.
    """
    forecast = predict_last_downloads(build_change_features(responses))
    forecast = checkpoint(
        forecast.select("url", "response_id", "changed", "probability")
    )
    error_metrics = forecast.agg(
        F.count("*").alias("pages"),
        F.expr("avg(pow(probability - int(changed), 2)) AS model_error"),
        F.expr("var_pop(int(changed)) AS baseline_error"),
    )
    publish_tables(output_dir, change_forecast_error=error_metrics)
    return forecast


def page_change_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which pages are likely to have changed, to prioritize recrawls."""
    responses = read_table(spark, data_dir, "page_responses")
    return forecast_changes(
        responses, output_dir or new_scratch_dir(spark, "change-forecast")
    )
