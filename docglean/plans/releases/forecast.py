"""Forecast the number of days until each repository's next release."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import DAY, elapsed
from docglean.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_position,
    lag_value,
    running_sum,
)
from docglean.scratch import checkpoint_with_metric, new_scratch_dir
from docglean.sources.feeds import RELEASE_ORDER, dated_releases, read_feeds
from docglean.sources.store import publish_tables

MIN_RELEASES = 5
FEATURES = ("typical_gap", "unevenness")
# Floating-point sums vary slightly between runs, so round the weights for reproducibility.
WEIGHT_DECIMALS = 3


def build_gap_features(releases: DataFrame) -> DataFrame:
    """Return each release gap in ``days``, with features from the repository's earlier gaps.

    ``age`` counts backwards: 1 is a repository's latest gap and 0 is the next, unobserved one.
    Features use running sums of the log-transformed gaps and are null for a repository's first gap.
    ``typical_gap`` is the root mean square of the log gaps; ``unevenness`` is that minus their mean.
    """
    days = elapsed("previous_at", "published_at") / DAY
    # Scaling to integer hundredths keeps sums exact and bounds the median's input cardinality.
    log_gap = F.round(100 * F.log1p(days)).cast("long")
    ordered = OrderedGroups.of(releases, ["repo_id"], RELEASE_ORDER).measure(
        previous_at=lag_value("published_at"),
        number=row_position(),
        releases=group_sum(F.lit(1)),
    )
    with_sums = ordered.measure(
        total=running_sum(log_gap), squares=running_sum(log_gap * log_gap)
    )
    gaps = with_sums.rows.filter("number > 0").withColumns(
        {"days": days, "log_gap": log_gap}
    )
    observed_gaps = gaps.selectExpr(
        "* EXCEPT (number, total, squares)",
        "number - 1 AS earlier_gaps",
        "total - log_gap AS total",
        "squares - log_gap * log_gap AS squares",
    )
    next_gaps = gaps.filter("number = releases - 1").selectExpr(
        "repo_id", "releases", "number AS earlier_gaps", "total", "squares"
    )
    return observed_gaps.unionByName(next_gaps, allowMissingColumns=True).selectExpr(
        "* EXCEPT (tag, previous_at, total, squares)",
        "releases - 1 - earlier_gaps AS age",
        "sqrt(try_divide(squares, earlier_gaps)) / 100 AS typical_gap",
        "typical_gap - try_divide(total, earlier_gaps) / 100 AS unevenness",
    )


def fit_gap_model(train_df: DataFrame, num_examples: int) -> Column:
    """Fit the log gap's residual from ``typical_gap`` and return a column of predicted days.

    Gaps are heavy-tailed, so the Huber loss is set close to absolute error. Repositories are
    weighted about equally, and regularization is stronger when there are fewer examples.
    """
    log_days = F.col("typical_gap")
    if num_examples:
        regression = LinearRegression(
            loss="huber",
            epsilon=1.05,
            regParam=1 / num_examples,
            weightCol="weight",
            tol=1e-4,
        )
        model = regression.fit(
            train_df.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                (F.col("log_gap") / 100 - log_days).alias("label"),
                (1 / F.col("releases")).alias("weight"),
            )
        )
        log_days += round(model.intercept, WEIGHT_DECIMALS)
        for feature, weight in zip(FEATURES, model.coefficients):
            log_days += F.col(feature) * round(float(weight), WEIGHT_DECIMALS)
    return F.greatest(F.expm1(log_days), F.lit(0.0))


def forecast_releases(releases: DataFrame, output_dir: str) -> DataFrame:
    """Predict each repository's latest gap, which is held out, and its next gap.

    The model trains on all remaining gaps except each repository's first. Overwrites the
    ``forecast_error`` table with the log-scale mean absolute error of the model and of a baseline
    that always predicts the global median.
    """
    is_training = F.expr("age > 1 AND earlier_gaps > 0")
    examples, train_count = checkpoint_with_metric(
        build_gap_features(releases), F.count_if(is_training)
    )
    prediction = fit_gap_model(examples.filter(is_training), train_count)
    scored = examples.filter(f"releases >= {MIN_RELEASES}").withColumn(
        "predicted", prediction
    )
    holdout = scored.filter("age = 1").selectExpr(
        "repo_id",
        "published_at AS last_release_at",
        "days AS actual_days",
        "predicted AS predicted_days",
    )
    baseline = scored.filter("age > 1").agg(F.median("log_gap") / 100)
    errors = holdout.withColumn("baseline", baseline.scalar()).agg(
        F.count("*").alias("repos"),
        F.expr("avg(abs(log1p(predicted_days) - log1p(actual_days))) AS model_error"),
        F.expr("avg(abs(baseline - log1p(actual_days))) AS baseline_error"),
    )
    publish_tables(output_dir, forecast_error=errors)
    forecasts = scored.filter("age = 0").selectExpr("repo_id", "predicted AS next_days")
    return holdout.join(forecasts, "repo_id")


def next_release_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the days until each repository's next release, evaluating on its latest release."""
    releases = dated_releases(read_feeds(spark, data_dir))
    return forecast_releases(
        releases, output_dir or new_scratch_dir(spark, "release-forecast")
    )
