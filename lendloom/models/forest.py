"""The tree-based default risk model: a random forest on the raw features.

A forest trains all its trees in the same few passes over the data, whereas boosting needs several
passes per tree. The trees regress on the 0/1 label, so each leaf predicts a default rate. Spark
ML's classifier would merge leaves with the same majority class, which is most of them when
defaults are rare.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.features.labels import TARGET
from lendloom.functions.arrays import double_array_literal
from lendloom.models.dataset import FEATURE_VALUES, ClassCounts
from lendloom.sources.schemas import CLIENT_ID

NUM_TREES = 60
MAX_DEPTH = 5

# Minimum number of training rows per leaf.
MIN_ROWS_PER_LEAF = 20

# Number of training data partitions. On a cluster, use one per few million rows.
NUM_PARTITIONS = 8

# Replaces nulls. Lower than any real value, so a single split can isolate missing history.
NO_HISTORY_SENTINEL = -1e18


def _model_inputs() -> Column:
    """Build the feature vector, casting to float to mask differences due to summation order."""
    values = F.col(FEATURE_VALUES).cast("array<float>")
    return array_to_vector(
        F.transform(values, lambda value: F.coalesce(value, F.lit(NO_HISTORY_SENTINEL)))
    )


@dataclass(frozen=True)
class Forest:
    """A random forest fitted on the packed features."""

    model: RandomForestRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability of default."""
        return self.score_with_leaves(df).drop("leaves")

    def score_with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``leaves``, a vector of the row's leaf index in each tree."""
        return self.model.transform(df.withColumn("_features", _model_inputs())).drop(
            "_features"
        )


def fit_forest(
    train_df: DataFrame,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    balanced: bool = False,
    seed: int = 0,
    leaf_rows: int = MIN_ROWS_PER_LEAF,
    partitions: int = NUM_PARTITIONS,
) -> Forest | None:
    """Fit a random forest on all rows, or return None if either class is missing.

    Bagging samples per partition, so rows are repartitioned and sorted by client id. The model
    then depends on the training rows and ``partitions``, not on the input's physical layout.
    """
    class_counts = ClassCounts.of(train_df)
    if not all(class_counts):
        return None
    row_count = sum(class_counts)
    weight = (
        double_array_literal(class_counts.row_weights(balanced))[F.col(TARGET)]
        * row_count
    )
    examples = (
        train_df.repartition(partitions, CLIENT_ID)
        .sortWithinPartitions(CLIENT_ID)
        .select(TARGET, _model_inputs().alias("_features"), weight.alias("weight"))
    )
    estimator = RandomForestRegressor(
        featuresCol="_features",
        labelCol=TARGET,
        weightCol="weight",
        predictionCol="score",
        leafCol="leaves",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=leaf_rows,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return Forest(estimator.fit(examples))
