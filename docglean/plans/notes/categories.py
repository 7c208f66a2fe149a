"""Classify release notes into categories using a model trained on hand-labelled examples."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import WORD_PATTERN, strip_text
from docglean.operators.sets import union_all
from docglean.parallel import run_concurrently
from docglean.scratch import checkpoint, checkpoint_with_metric, new_scratch_dir
from docglean.sources.store import VersionedFolder, publish_tables
from docglean.sources.tables import read_table

NUM_FOLDS = 5
HASHED_FEATURES = 2**16


class NoteClassifier:
    """Naive Bayes on binary bag-of-words features. Feature hashing avoids a vocabulary cutoff."""

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def train(cls, labelled_notes: DataFrame) -> "NoteClassifier":
        """Fit a classifier on a DataFrame with ``note`` and ``category`` columns."""
        stages = [
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            RegexTokenizer(
                inputCol="note", outputCol="words", pattern=WORD_PATTERN, gaps=False
            ),
            HashingTF(
                numFeatures=HASHED_FEATURES,
                binary=True,
                inputCol="words",
                outputCol="hashed",
            ),
            NaiveBayes(featuresCol="hashed", smoothing=0.01),
        ]
        return cls(
            Pipeline(stages=stages).fit(labelled_notes.select("note", "category"))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NoteClassifier":
        """Load the latest classifier saved to ``model_dir``."""
        versions = VersionedFolder(spark, model_dir).current()
        if not versions:
            raise FileNotFoundError(f"There is no complete model in {model_dir}.")
        return cls(PipelineModel.load(versions[-1].path))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier as a new version in ``model_dir``."""
        VersionedFolder(spark, model_dir).commit(
            lambda version: self._model.save(version.path)
        )

    def classify(self, df: DataFrame, text_col: str = "note") -> DataFrame:
        """Classify ``text_col``, adding the ``predicted`` category and its ``confidence``."""
        notes = df.select(
            F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("note")
        )
        categories = F.lit(list(self._model.stages[0].labelsArray[0]))
        return self._model.transform(notes).select(
            "row.*",
            F.get(categories, F.col("prediction").cast("int")).alias("predicted"),
            F.round(F.array_max(vector_to_array("probability")), 9).alias("confidence"),
        )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per category over the labelled rows of ``predictions``."""
    unpivoted = predictions.filter("category IS NOT NULL").selectExpr(
        "category = predicted AS correct",
        "stack(2, category, true, predicted, false) AS (category, is_label)",
    )
    return unpivoted.groupBy("category").agg(
        F.count_if("is_label").alias("labelled"),
        F.expr("avg(int(correct)) FILTER (WHERE NOT is_label) AS precision"),
        F.expr("avg(int(correct)) FILTER (WHERE is_label) AS recall"),
    )


def categorize_notes(note_labels: DataFrame, output_dir: str) -> DataFrame:
    """Predict a category for every note; save ``category_model`` and ``category_quality``.

    Labelled notes get out-of-fold predictions. Folds are assigned by hashing the note text, so
    duplicates share a fold and cannot leak into its training set. The saved model is trained on
    all labelled notes and predicts the unlabelled ones.
    """
    spark = note_labels.sparkSession
    normalized_text = F.lower(F.upper(strip_text("note")))
    fold = F.when(
        F.isnotnull("category"), F.pmod(F.xxhash64(normalized_text), F.lit(NUM_FOLDS))
    )
    notes = note_labels.filter(normalized_text != "").withColumn("fold", fold)
    notes, folds = checkpoint_with_metric(notes, F.collect_set("fold"))

    def predict_fold(fold: int) -> DataFrame:
        held_out = notes.filter(f"fold = {fold}")
        if len(folds) == 1:
            return _uniform_predictions(held_out)
        return NoteClassifier.train(notes.filter(f"fold != {fold}")).classify(held_out)

    def predict_unlabelled() -> DataFrame:
        if not folds:
            return _uniform_predictions(notes)
        classifier = NoteClassifier.train(notes.filter("fold IS NOT NULL"))
        classifier.save(spark, f"{output_dir}/category_model")
        return classifier.classify(notes.filter("fold IS NULL"))

    prediction_dfs = run_concurrently(
        spark, predict_unlabelled, *(partial(predict_fold, n) for n in folds)
    )
    predictions = checkpoint(union_all(prediction_dfs).drop("note", "fold"))
    publish_tables(output_dir, category_quality=precision_and_recall(predictions))
    return predictions


def _uniform_predictions(notes: DataFrame) -> DataFrame:
    """Predict the first category with uniform confidence when there is no training data."""
    return notes.withColumns(
        {
            "predicted": notes.agg(F.min("category")).scalar(),
            "confidence": notes.agg(
                F.expr("try_divide(1, count(DISTINCT category))")
            ).scalar(),
        }
    )


def note_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a release note classifier and return an out-of-sample prediction for each note."""
    note_labels = read_table(spark, data_dir, "note_labels")
    return categorize_notes(
        note_labels, output_dir or new_scratch_dir(spark, "categories")
    )
