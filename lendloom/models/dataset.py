"""Build the modelling dataset and assign train/holdout splits and cross-validation folds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.labels import TARGET, is_default, is_labelled
from lendloom.features.loading import load_matrix
from lendloom.functions.arrays import to_double_array
from lendloom.operators.running import running_totals
from lendloom.scratch import materialize
from lendloom.sources.schemas import CLIENT_ID

# Models are trained on decisions before this date and evaluated on the rest.
TRAINING_END = "2025-05-01"

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

# Array column holding a row's features. A single column keeps the models' query plans small.
FEATURE_VALUES = "feature_values"

# Folds are assigned within 2**12 hash ranges per class, so no task has to sort an entire class.
_FOLD_BLOCK_BITS = 12


class ClassCounts(NamedTuple):
    """Number of training rows in each class."""

    goods: int
    defaults: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count the labelled rows in each class."""
        return cls(*df.agg(F.count_if(~is_default()), F.count_if(is_default())).first())

    def row_weights(self, balanced: bool) -> tuple[float, float]:
        """Return the sample weights for good and default rows, which sum to 1 over all rows."""
        if balanced:
            return 0.5 / self.goods, 0.5 / self.defaults
        return 1 / sum(self), 1 / sum(self)


def pack_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the feature columns with the single array column that the models expect."""
    return df.withColumn(FEATURE_VALUES, to_double_array(features)).drop(*features)


def with_split(df: DataFrame, training_end: str = TRAINING_END) -> DataFrame:
    """Add ``split``: labelled rows are train if decided before ``training_end``, else holdout."""
    is_before_cutoff = F.col("decided_at") < F.lit(training_end).cast("timestamp_ntz")
    labelled_split = F.when(is_before_cutoff, TRAIN).otherwise(HOLDOUT)
    return df.withColumn(
        "split", F.when(is_labelled(), labelled_split).otherwise(UNLABELLED)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split") == split)


def build_modelling_table(
    spark: SparkSession, input_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Build the packed client matrix with ``split``, materialized since training reads it often."""
    features_df = load_matrix(spark, input_dir, extra=["decided_at"])
    return materialize(with_split(pack_features(features_df), training_end))


def exclude_fold(df: DataFrame, fold: int | None) -> DataFrame:
    """Return the training rows outside ``fold``, or all rows if ``fold`` is None."""
    return df if fold is None else df.where(F.col("fold") != fold)


def with_folds(labelled_df: DataFrame, n_folds: int, seed: int = 0) -> DataFrame:
    """Add a stratified, 1-based ``fold`` column.

    Each class is assigned round-robin in hash order, so its fold sizes differ by at most 1.
    """
    hashed_df = labelled_df.withColumns(
        {"_draw": F.xxhash64(CLIENT_ID, F.lit(seed)), "cards": F.lit(1)}
    )
    hash_bucket = F.shiftright("_draw", 64 - _FOLD_BLOCK_BITS)
    ranked_df = running_totals(
        hashed_df, TARGET, ["_draw", CLIENT_ID], {"cards": "sum"}, hash_bucket
    )
    fold = ((F.col("running_cards") - 1) % n_folds + 1).cast("int")
    return ranked_df.select(*labelled_df.columns, fold.alias("fold"))
