"""Jobs that train default risk models and score applications in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET
from lendloom.features.loading import load_matrix
from lendloom.functions.flags import flag
from lendloom.models.dataset import (
    TRAIN,
    TRAINING_END,
    build_modelling_table,
    pack_features,
    filter_split,
    with_split,
)
from lendloom.models.forest import MIN_ROWS_PER_LEAF, NUM_PARTITIONS, Forest, fit_forest
from lendloom.models.registry import load_model, store_model, with_scores
from lendloom.models.scorecard import Scorecard, fit_scorecard
from lendloom.scratch import output_folder
from lendloom.session import run_concurrently
from lendloom.sources.schemas import CLIENT_ID
from lendloom.sources.store import publish

SCORECARD_MODEL = "default_scorecard"
FOREST_MODEL = "default_forest"

# Class-balanced scores at or above this threshold predict a default.
DEFAULT_THRESHOLD = 0.5


def train_scorecard(table: DataFrame, model_dir: str) -> DataFrame:
    """Fit the class-balanced scorecard on the training split, save it and return its terms."""
    model = fit_scorecard(filter_split(table, TRAIN))
    return store_model(table.sparkSession, model, model_dir, SCORECARD_MODEL)


def load_or_fit_scorecard(table: DataFrame, model_dir: str | None) -> Scorecard | None:
    """Load the scorecard from ``model_dir`` if given; otherwise fit one on the training split."""
    if model_dir:
        return load_model(table.sparkSession, model_dir, SCORECARD_MODEL)
    return fit_scorecard(filter_split(table, TRAIN))


def load_or_fit_forest(table: DataFrame, model_dir: str | None) -> Forest | None:
    """Load the forest from ``model_dir`` if given; otherwise fit one on the training split."""
    if model_dir:
        return load_model(table.sparkSession, model_dir, FOREST_MODEL)
    return fit_forest(filter_split(table, TRAIN))


def _publish_scores(
    table: DataFrame, model_dir: str, model: str, output_dir: str | None
) -> DataFrame:
    scored = with_scores(table, load_model(table.sparkSession, model_dir, model))
    prediction = flag(F.col("score") >= DEFAULT_THRESHOLD).alias("predicted_default")
    scores = scored.select(CLIENT_ID, "split", TARGET, "score", prediction)
    return publish(scores, output_dir, "default_risk_scores")


def default_logistic_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Train and save the class-balanced logistic regression scorecard; return its terms."""
    table = build_modelling_table(spark, input_dir, training_end)
    return train_scorecard(table, output_folder(spark, output_dir))


def score_applications(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    model: str = SCORECARD_MODEL,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Score every application with a previously saved model and publish the scores."""
    matrix = pack_features(load_matrix(spark, input_dir, extra=["decided_at"]))
    return _publish_scores(
        with_split(matrix, training_end), model_dir, model, output_dir
    )


def default_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Train and save the class-balanced scorecard, then score every application with it."""
    folder = output_folder(spark, output_dir)
    table = build_modelling_table(spark, input_dir, training_end)
    train_scorecard(table, folder)
    return _publish_scores(table, folder, SCORECARD_MODEL, folder)


def default_tree_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: str = TRAINING_END,
    leaf_rows: int = MIN_ROWS_PER_LEAF,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Train and save a random forest, and publish its default probabilities for pricing.

    Classes are not rebalanced, so the probabilities reflect the true default rate.
    """
    folder = output_folder(spark, output_dir)
    table = build_modelling_table(spark, input_dir, training_end)
    forest = fit_forest(
        filter_split(table, TRAIN), leaf_rows=leaf_rows, partitions=partitions
    )
    probabilities = with_scores(table, forest).select(
        CLIENT_ID, "split", TARGET, F.col("score").alias("probability")
    )
    _, published_scores = run_concurrently(
        spark,
        lambda: store_model(spark, forest, folder, FOREST_MODEL),
        lambda: publish(probabilities, folder, "default_tree_scores"),
    )
    return published_scores
