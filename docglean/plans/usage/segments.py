"""Cluster accounts that use similar functions, so their migrations can be planned together.

Each account is a unit vector with equal weight on every function it uses. Private functions make
the dimensionality grow with the data, and MLlib does not distribute its centroids. K-means
therefore runs on fixed-size hashed vectors, and the segments are then refined in the exact feature
space, where the centroids are a DataFrame with one row per function.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import collect_ordered
from docglean.operators.partitions import repartition_deterministically
from docglean.parallel import run_concurrently
from docglean.scratch import checkpoint, checkpoint_with_metric, new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.usage import read_reports, valid_lines

HASHED_FEATURES = 2**13
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)
# Refinement stops once at most this fraction of accounts is closer to another segment's centroid.
CONVERGENCE_THRESHOLD = 0.01
TOP_FUNCTIONS_PER_SEGMENT = 10
_DISTANCE_TOLERANCE = 1e-7


def assign_initial_segments(usage: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means on hashed vectors and return ``account_id``, ``functions`` and ``segment``."""
    bucket = F.pmod(F.xxhash64("function_name"), F.lit(HASHED_FEATURES))
    accounts = usage.groupBy("account_id").agg(
        F.count("*").alias("functions"), F.collect_set(bucket).alias("buckets")
    )
    accounts, num_accounts = checkpoint_with_metric(accounts, F.count("*"))
    if min(num_accounts, num_segments) < 2:
        return accounts.selectExpr("account_id", "functions", "0 AS segment")
    hashing_tf = HashingTF(
        inputCol="buckets", outputCol="used", numFeatures=HASHED_FEATURES
    )
    vectors = hashing_tf.transform(
        repartition_deterministically(accounts, "account_id", num_accounts)
    )
    vectors = checkpoint(
        Normalizer(inputCol="used", outputCol="features").transform(vectors)
    )
    # The block solver fails when there are fewer distinct vectors than segments.
    k_means = partial(
        KMeans, k=num_segments, maxIter=40, solver="row", predictionCol="segment"
    )
    fit_tasks = (partial(k_means(seed=seed).fit, vectors) for seed in SEEDS)
    models = run_concurrently(usage.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_accounts, 6)
    )
    return best_model.transform(vectors).select("account_id", "functions", "segment")


def compute_centroid_distances(
    usage: DataFrame, accounts: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute each account's squared distance to its ``own`` and ``nearest`` centroids.

    Both columns are structs of ``distance`` and ``segment``. ``sizes`` maps each non-empty segment
    to its number of accounts.
    """
    weighted = usage.join(accounts, "account_id").withColumn(
        "weight", 1 / F.sqrt("functions")
    )
    centroids = weighted.groupBy("function_name").agg(
        *(
            F.expr(f"sum(if(segment = {n}, weight, 0)) / {sizes[n]} AS centre{n}")
            for n in sizes
        )
    )
    squared_norms_expr = F.array(
        *(F.expr(f"sum(centre{n} * centre{n})") for n in sizes)
    )
    centroids, squared_norms = checkpoint_with_metric(centroids, squared_norms_expr)
    distances = (
        F.expr(
            f"struct(1 - 2 * sum(weight * centre{n}) + {squared_norm}D AS distance, {n} AS segment)"
        )
        for n, squared_norm in zip(sizes, squared_norms)
    )
    return (
        weighted.join(centroids, "function_name")
        .groupBy("account_id", "functions", "segment")
        .agg(F.array(*distances).alias("centres"))
        .selectExpr(
            "account_id",
            "functions",
            "filter(centres, centre -> centre.segment = segment)[0] AS own",
            "array_min(centres) AS nearest",
        )
    )


def refine_segments(
    usage: DataFrame, accounts: DataFrame, num_segments: int
) -> DataFrame:
    """Reassign accounts to their nearest exact centroid until convergence, and add ``distance``."""
    counts_expr = F.array(
        *(F.expr(f"count_if(segment = {n})") for n in range(num_segments))
    )
    should_reassign = f"nearest.distance < own.distance - {_DISTANCE_TOLERANCE}"
    while True:
        accounts, account_counts = checkpoint_with_metric(accounts, counts_expr)
        sizes = {segment: size for segment, size in enumerate(account_counts) if size}
        if not sizes:
            return accounts.withColumn("distance", F.lit(0.0))
        distances = compute_centroid_distances(usage, accounts, sizes)
        distances, reassign_rate = checkpoint_with_metric(
            distances, F.expr(f"avg(int({should_reassign}))")
        )
        if reassign_rate <= CONVERGENCE_THRESHOLD:
            return distances.selectExpr(
                "account_id",
                "functions",
                "own.segment",
                "round(abs(own.distance), 12) AS distance",
            )
        accounts = distances.selectExpr(
            "account_id",
            "functions",
            f"if({should_reassign}, nearest.segment, own.segment) AS segment",
        )


def describe_segments(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each segment's number of ``accounts`` and its most widely used functions."""
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc("count"), "function_name"
    )
    top_functions = (
        usage.join(accounts, "account_id")
        .groupBy("segment", "function_name")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_FUNCTIONS_PER_SEGMENT)
        .groupBy("segment")
        .agg(collect_ordered("function_name", "place").alias("typical_functions"))
    )
    return (
        accounts.groupBy("segment")
        .agg(F.count("*").alias("accounts"))
        .join(top_functions, "segment")
    )


def segment_accounts(
    reports: DataFrame, num_segments: int, output_dir: str
) -> DataFrame:
    """Cluster accounts into at most ``num_segments`` segments, numbered by lowest account id.

    ``distance`` is the squared distance to the segment's centroid. Overwrites ``segment_profiles``.
    """
    usage = checkpoint(
        valid_lines(reports).select("account_id", "function_name").distinct()
    )
    accounts = refine_segments(
        usage, assign_initial_segments(usage, num_segments), num_segments
    )
    segment_numbers = (
        accounts.groupBy("segment")
        .agg(F.min("account_id").alias("lowest"))
        .agg(collect_ordered("segment", "lowest").alias("segments"))
        .selectExpr("posexplode(segments) AS (number, segment)")
    )
    accounts = accounts.join(materialize_lookup(segment_numbers), "segment").selectExpr(
        "account_id", "int(functions) AS functions", "number AS segment", "distance"
    )
    publish_tables(output_dir, segment_profiles=describe_segments(usage, accounts))
    return accounts


def account_usage_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster accounts by the functions they use."""
    output_dir = output_dir or new_scratch_dir(spark, "segments")
    return segment_accounts(read_reports(spark, data_dir), segments, output_dir)
