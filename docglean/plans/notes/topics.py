"""Topic modelling of release notes and changelogs, broken down by product and repository."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions.text import words
from docglean.operators.keyed import collect_ordered
from docglean.operators.partitions import repartition_deterministically
from docglean.parallel import run_concurrently
from docglean.plans.notes.pages import scrape_notes
from docglean.plans.releases.changelogs import changelog_notes
from docglean.scratch import checkpoint, checkpoint_with_metric
from docglean.sources.feeds import known_releases, read_feeds
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb

HASHED_FEATURES = 2**15
MAX_ITERATIONS = 12
NUM_INITIALIZATIONS = 3
WORDS_PER_TOPIC = 8
_SOURCE_KEY = ("source_kind", "source_id")


def union_note_sources(scraped_notes: DataFrame, releases: DataFrame) -> DataFrame:
    """Union the ``text`` of all notes and changelog lines, tagged with source kind and ID."""
    product_notes = scraped_notes.selectExpr(
        "'product' AS source_kind", "product_id AS source_id", "text"
    )
    repo_notes = releases.select(
        F.lit("repo"), "repo_id", F.explode(changelog_notes("changelog"))
    )
    return product_notes.union(repo_notes)


def discover_topics(notes: DataFrame, topics: int) -> DataFrame:
    """Fit a topic model to the ``notes``, and count each source's notes by their main topic.

    Returns each topic's ``top_words`` and its ``share`` of the source's notes. Documents are
    deduplicated before fitting so that boilerplate repeated across releases does not form a topic.
    """
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    content_words = F.array_except(words(F.coalesce("text", F.lit(""))), stop_words)
    terms = F.filter(content_words, lambda word: word.rlike(r"\p{L}{2}"))
    note_counts = checkpoint(notes.groupBy(*_SOURCE_KEY, terms.alias("terms")).count())
    topic_counts = (
        note_counts.join(
            assign_main_topics(note_counts.select("terms").distinct(), topics), "terms"
        )
        .groupBy(*_SOURCE_KEY, "topic", "top_words")
        .agg(F.sum("count").alias("notes"))
    )
    # Window partitions stay small because each source has at most one row per topic.
    source_total = F.sum("notes").over(Window.partitionBy(*_SOURCE_KEY))
    return topic_counts.withColumn("share", F.col("notes") / source_total)


def assign_main_topics(documents: DataFrame, topics: int) -> DataFrame:
    """Add the main ``topic`` and its ``top_words`` to distinct arrays of ``terms``.

    Notes are short and cover a single subject, so topics are k-means clusters by cosine distance,
    taken from the lowest-cost of several runs. All terms are hashed into features, and each
    iteration reads all documents. Both columns are null only for the document with no terms.
    """
    has_terms = F.size("terms") > 0
    documents, num_docs = checkpoint_with_metric(documents, F.count_if(has_terms))
    if not num_docs:
        return documents.selectExpr(
            "terms", "int(NULL) AS topic", "string(NULL) AS top_words"
        )

    hashing_tf = HashingTF(
        numFeatures=HASHED_FEATURES, inputCol="terms", outputCol="features"
    )
    repartitioned = repartition_deterministically(
        documents.filter(has_terms), "terms", num_docs
    )
    vectors = checkpoint(hashing_tf.transform(repartitioned))
    k_means = partial(
        KMeans, k=topics, distanceMeasure="cosine", maxIter=MAX_ITERATIONS
    )
    fit_tasks = (
        partial(k_means(seed=seed).fit, vectors) for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(documents.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    assignments = checkpoint(
        best_model.transform(vectors)
        .selectExpr("terms", "prediction AS topic")
        .unionByName(documents.filter(~has_terms), allowMissingColumns=True)
    )
    # The lookup is small enough to broadcast: one short label per topic.
    return assignments.join(
        F.broadcast(_top_words_per_topic(assignments)), "topic", "left"
    )


def _top_words_per_topic(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, scored by in-topic frequency and exclusivity to the topic."""
    term_counts = (
        assignments.selectExpr("topic", "explode(terms) AS term")
        .groupBy("topic", "term")
        .count()
    )
    term_score = F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("telling"), "term")
    )
    return (
        term_counts.withColumn("telling", term_score)
        .withColumn("place", rank)
        .filter(F.col("place") <= WORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(F.array_join(collect_ordered("term", "place"), " ").alias("top_words"))
    )


def release_note_topics(
    spark: SparkSession, data_dir: str, topics: int = 12
) -> DataFrame:
    """Discover topics in all notes and changelogs, and report each source's topic distribution."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    releases = known_releases(read_feeds(spark, data_dir, changelogs=True))
    return discover_topics(
        union_note_sources(scrape_notes(products, web), releases), topics
    )
