"""Calibration and score drift monitoring for applications after the training period.

Jobs check the deployed model saved in ``model_dir``, or fit a new one if it is not given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.labels import is_default
from lendloom.models.dataset import (
    HOLDOUT,
    TRAINING_END,
    build_modelling_table,
    filter_split,
)
from lendloom.models.registry import with_scores
from lendloom.models.scoring import load_or_fit_forest, load_or_fit_scorecard
from lendloom.operators.grouping import summarize
from lendloom.reports.screening import drift_by_quarter

# Inclusive lower bound on the probability of default for each risk grade.
GRADE_LOWER_BOUNDS = (0.0, 0.04, 0.06, 0.1, 0.2)


def calibration_by_grade(
    scored: DataFrame, floors: Sequence[float] = GRADE_LOWER_BOUNDS
) -> DataFrame:
    """Compute expected and observed defaults per risk grade from scored, labelled rows.

    ``surprise`` is the z-score of the difference; beyond about +/-2 the grade is mispriced.
    """
    score = F.col("score")
    matched_bounds = (F.when(score >= bound, bound) for bound in floors)
    expected = F.sum(score)
    observed = F.count_if(is_default())
    return summarize(
        scored.withColumn("grade_floor", F.greatest(F.lit(0.0), *matched_bounds)),
        "grade_floor",
        application_count=F.count("*"),
        expected_defaults=expected,
        observed_defaults=observed,
        surprise=F.try_divide(observed - expected, F.sqrt(F.sum(score * (1 - score)))),
    )


def probability_calibration(
    spark: SparkSession,
    input_dir: str,
    floors: Sequence[float] = GRADE_LOWER_BOUNDS,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the forest's expected defaults with observed defaults per grade on the holdout."""
    table = build_modelling_table(spark, input_dir, training_end)
    forest = load_or_fit_forest(table, model_dir)
    return calibration_by_grade(
        with_scores(filter_split(table, HOLDOUT), forest), floors
    )


def score_drift(
    spark: SparkSession,
    input_dir: str,
    training_end: str = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure quarterly score drift from the training period. The metric requires no labels."""
    table = build_modelling_table(spark, input_dir, training_end)
    scored = with_scores(table, load_or_fit_scorecard(table, model_dir))
    return drift_by_quarter(scored, training_end, ["score"]).drop("feature")
