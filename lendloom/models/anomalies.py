"""Anomaly detection on applicants' credit histories."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.loading import load_matrix
from lendloom.functions.arrays import names
from lendloom.models.dataset import FEATURE_VALUES, pack_features
from lendloom.models.scaling import Scaling
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.matrices import map_rows, sum_over_rows
from lendloom.operators.running import running_totals
from lendloom.scratch import materialize
from lendloom.sources.schemas import CLIENT_ID
from lendloom.sources.store import publish

# Added to the covariance diagonal to keep it invertible, as some features are exact duplicates.
VARIANCE_FLOOR = 0.05

ANOMALY_FRACTION = 0.01


def _precision_matrix(rows: DataFrame, scaling: Scaling) -> np.ndarray:
    """Compute the inverse covariance matrix of the standardised features."""
    n_features = len(scaling.centers)
    covariance = VARIANCE_FLOOR * np.eye(n_features)
    if n_rows := rows.count():
        gram_matrix = sum_over_rows(
            rows.select(scaling.inputs()), lambda x: (x.T @ x).ravel()
        )
        covariance += gram_matrix.reshape(n_features, n_features) / n_rows
    return np.linalg.inv(covariance)


def with_anomaly_score(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the ``unusualness`` score and its top contributing feature to rows with packed features.

    The score is the Mahalanobis distance from the mean feature vector, scaled so that typical rows
    score about 1 or less. It is high for extreme values and for rare combinations of typical ones.
    """
    scaling = Scaling.fit(rows, len(features))
    precision = _precision_matrix(rows, scaling)

    def score_batch(inputs: np.ndarray) -> np.ndarray:
        contributions = inputs @ precision * inputs
        return np.column_stack(
            [np.sqrt(contributions.mean(axis=1)), contributions.argmax(axis=1)]
        )

    result = F.col("_verdict")
    top_feature_index = result[1].cast("int")
    return rows.withColumn("_verdict", map_rows(scaling.inputs(), score_batch)).select(
        *rows.drop(FEATURE_VALUES).columns,
        result[0].alias("unusualness"),
        names(features)[top_feature_index].alias("top_feature"),
        F.col(FEATURE_VALUES)[top_feature_index].alias("top_value"),
    )


def with_percentile(rows: DataFrame, value: str) -> DataFrame:
    """Add ``percentile``: the exact percentage of rows with a smaller value."""
    counts_df = summarize(rows, value, ties=F.count("*"))
    ranked_df = running_totals(counts_df, [], [value], {"ties": "sum"})
    percentile = F.expr("100 * (running_ties - ties) / total_ties").alias("percentile")
    return lookup_join(rows, ranked_df.select(value, percentile), value).select(
        *rows.columns, "percentile"
    )


def unusual_client_histories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    flagged_share: float = ANOMALY_FRACTION,
) -> DataFrame:
    """Compute each applicant's anomaly score and flag the highest for manual review."""
    features_df = materialize(
        pack_features(load_matrix(spark, input_dir)).select(CLIENT_ID, FEATURE_VALUES)
    )
    scores_df = with_percentile(
        materialize(with_anomaly_score(features_df)), "unusualness"
    )
    flagged_df = scores_df.withColumn(
        "flagged", F.col("percentile") >= 100 * (1 - flagged_share)
    )
    return publish(flagged_df, output_dir, "unusual_client_histories")
