"""Walk-forward backtest: score each quarter with a model trained only on earlier data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET, is_default, is_labelled
from lendloom.features.point_in_time import build_point_in_time_matrix
from lendloom.models.dataset import pack_features
from lendloom.models.registry import store_model
from lendloom.models.scorecard import fit_scorecard
from lendloom.operators.reshape import union_by_name
from lendloom.operators.separation import class_separation
from lendloom.scratch import materialize, output_folder
from lendloom.session import map_concurrently
from lendloom.sources.schemas import CLIENT_ID, require_sources
from lendloom.sources.store import cluster_by_keys, publish
from lendloom.sources.tables import read_sources

QUARTER = "quarter_start"

_SCORES_SCHEMA = (
    f"{CLIENT_ID} bigint, {TARGET} int, {QUARTER} date, train_count bigint, train_defaults bigint, "
    "score double"
)


def _training_sizes(labelled_df: DataFrame) -> dict[date, tuple[int, int]]:
    """Count rows and defaults before each quarter whose training data contains both classes."""
    quarter_counts_df = labelled_df.groupBy(QUARTER).agg(
        F.count("*"), F.count_if(is_default())
    )
    train_counts, n_rows, n_defaults = {}, 0, 0
    for quarter, quarter_rows, quarter_defaults in sorted(quarter_counts_df.collect()):
        if 0 < n_defaults < n_rows:
            train_counts[quarter] = n_rows, n_defaults
        n_rows = n_rows + quarter_rows
        n_defaults = n_defaults + quarter_defaults
    return train_counts


def out_of_time_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each quarter's point-in-time features with a model trained only on earlier quarters.

    Saves the scores with their quarter's ROC AUC, and each model as ``backtest_scorecard_<day>``.
    """
    output_path = output_folder(spark, output_dir)
    sources = read_sources(spark, input_dir)
    features_df = build_point_in_time_matrix(
        require_sources(sources), extra=["decided_at"]
    )
    with_quarter_df = features_df.withColumn(
        QUARTER, F.trunc(F.to_date("decided_at"), "quarter")
    )
    valid_df = materialize(
        pack_features(with_quarter_df.where(is_labelled() & F.isnotnull(QUARTER)))
    )
    labelled_df = materialize(cluster_by_keys(valid_df, QUARTER, CLIENT_ID))
    train_counts = _training_sizes(labelled_df)

    def backtest_quarter(quarter: date) -> DataFrame:
        model = fit_scorecard(labelled_df.where(F.col(QUARTER) < quarter))
        store_model(spark, model, output_path, f"backtest_scorecard_{quarter}")
        count_cols = (F.lit(count).cast("bigint") for count in train_counts[quarter])
        scored_df = model.score(labelled_df.where(F.col(QUARTER) == quarter))
        return scored_df.select(CLIENT_ID, TARGET, QUARTER, *count_cols, "score").toDF(
            *empty_df.columns
        )

    empty_df = spark.createDataFrame([], _SCORES_SCHEMA)
    scores_df = materialize(
        union_by_name(
            [empty_df, *map_concurrently(spark, backtest_quarter, train_counts)]
        )
    )
    quarter_auc_df = class_separation(scores_df, QUARTER, "score", TARGET).select(
        QUARTER, F.col("auc").alias("quarter_auc")
    )
    with_auc_df = scores_df.join(F.broadcast(quarter_auc_df), QUARTER)
    return publish(
        with_auc_df.select(*scores_df.columns, "quarter_auc"),
        output_path,
        "backtest_scores",
    )
