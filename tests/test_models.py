"""Tests for the models, using brute-force references on small data and a holdout on large data."""

import shutil
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.models.anomalies import unusual_client_histories, with_anomaly_score
from lendloom.models.backtest import out_of_time_backtest
from lendloom.models.dataset import FEATURE_VALUES, pack_features
from lendloom.models.rescoring import corrections_rescoring
from lendloom.models.risk_curve import monotone_risk_curve
from lendloom.models.scaling import Scaling, feature_moments
from lendloom.models.segments import assign_segments, client_segments
from lendloom.operators.reshape import create_local_frame
from lendloom.plans.feature_tables import client_feature_matrix
from lendloom.sources.schemas import BUREAU_CORRECTIONS, SOURCES
from lendloom.sources.tables import read_table
from lendloom.streaming.applications import stream_default_scoring
from tests import brute_force
from tests.brute_force import roc_auc
from tests.support import assert_rows, run_reference_sql

MODEL_TOLERANCE = 1e-5


@dataclass
class ModelDataset:
    """An input directory with a materialized feature matrix, plus the same matrix in pandas."""

    folder: str
    matrix: pd.DataFrame

    def rows(self, split: str) -> pd.DataFrame:
        return self.matrix[self.matrix.split == split]

    def fit(
        self, train: pd.DataFrame, features=FEATURES
    ) -> tuple[pd.DataFrame, np.ndarray, float]:
        """Fit a class-balanced logistic regression on `train`.

        Return the standardized features for all applications, the coefficients and the intercept.
        """
        inputs = brute_force.standardise(
            self.matrix[list(features)], train[list(features)]
        )
        labels = train.target.to_numpy(float)
        return inputs, *brute_force.fit_balanced_logistic(
            inputs.loc[train.index].to_numpy(), labels
        )

    def scores(self, train: pd.DataFrame | None = None, features=FEATURES) -> pd.Series:
        train = self.rows("train") if train is None else train
        inputs, coefficients, intercept = self.fit(train, features)
        return brute_force.sigmoid(inputs @ coefficients + intercept)


def prepare_dataset(spark, source_dir: str, dataset_dir: Path) -> ModelDataset:
    for source in (*SOURCES, BUREAU_CORRECTIONS):
        shutil.copyfile(
            f"{source_dir}/{source.name}.parquet",
            dataset_dir / f"{source.name}.parquet",
        )
    client_feature_matrix(spark, str(dataset_dir), str(dataset_dir))
    matrix = (
        run_reference_sql("wide_matrix", source_dir)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    decided_at = (
        pd.read_parquet(dataset_dir / "application.parquet")
        .set_index("sk_id_curr")
        .decided_at
    )
    is_before_cutoff = decided_at[matrix.index] < "2025-05-01"
    split = np.where(
        matrix.target.isin([0, 1]),
        np.where(is_before_cutoff, "train", "holdout"),
        "unlabelled",
    )
    return ModelDataset(
        str(dataset_dir),
        matrix.assign(split=split, decided_at=decided_at[matrix.index]),
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory):
    return prepare_dataset(
        spark, awkward_dir, tmp_path_factory.mktemp("awkward_matrix")
    )


@pytest.fixture(scope="module")
def medium(spark, medium_dir, tmp_path_factory):
    return prepare_dataset(spark, medium_dir, tmp_path_factory.mktemp("medium_matrix"))


@pytest.fixture(scope="module")
def large(spark, large_dir, tmp_path_factory):
    return prepare_dataset(spark, large_dir, tmp_path_factory.mktemp("large_matrix"))


@pytest.fixture(scope="module")
def empty(spark, empty_dir, tmp_path_factory):
    return prepare_dataset(spark, empty_dir, tmp_path_factory.mktemp("empty_matrix"))


@pytest.fixture(params=["awkward", "medium"])
def case(request):
    return request.getfixturevalue(request.param)


def to_pandas_by_client(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("sk_id_curr").sort_index()


def test_pooled_scaling_matches_global_statistics(spark):
    df = spark.range(50).selectExpr(
        "id", f"array(double(id * id), 1e9 + id, 7d, null) {FEATURE_VALUES}"
    )
    pooled = Scaling.pooled(feature_moments(df, group=F.floor(F.sqrt("id"))), 4)
    log_values = np.log1p([[i * i, 1e9 + i, 7, 0] for i in range(50)])
    assert pooled.centers == pytest.approx(log_values.mean(axis=0))
    assert pooled.scales == pytest.approx(log_values.std(axis=0), rel=1e-5, abs=1e-14)
    assert pooled.factors[2:] == [0, 0]


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_few_distinct_points_get_one_segment_each(spark, distinct):
    coordinates = [0.0, 1e-4, 2e-4, 1.0, 50.0, 1000.0][:distinct]
    points = create_local_frame(
        spark, [([x],) for x in coordinates + [0.0] * 50], "point array<double>"
    )
    assignments_df, _ = assign_segments(points, width=1, segments=6)
    distances_df = assignments_df.select("segment", "distance").distinct()
    assert_rows(distances_df, [(segment + 1, 0) for segment in range(distinct)])


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    amounts = np.linspace(1, 100, 200).tolist()
    rows = [
        (client_id, amount, 2 * amount, 5.0) for client_id, amount in enumerate(amounts)
    ] + [(-1, 5, 190, 5)]
    matrix = create_local_frame(
        spark, rows, "client int, lent double, owed double, constant double"
    )
    features = ["lent", "owed", "constant"]
    scored_df = with_anomaly_score(pack_features(matrix, features), features)
    top_anomaly = scored_df.orderBy(F.desc("unusualness")).first()
    assert (top_anomaly.client, top_anomaly.top_feature, top_anomaly.top_value) == (
        -1,
        "lent",
        5,
    )
