"""Isotonic regression of default risk on a single feature, for scorecard binning."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import BUREAU_FEATURES
from lendloom.features.labels import TARGET, is_labelled
from lendloom.features.loading import load_matrix
from lendloom.functions.numeric import round_for_comparison
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.scratch import materialize
from lendloom.sources.schemas import CLIENT_ID


def with_monotone_rate(rows: DataFrame, feature_col: str) -> DataFrame:
    """Add ``fitted_rate``, the least-squares default rate that is non-decreasing in the feature.

    Rows are grouped by value first, so a value that most clients share is a single weighted point.
    Spark ML then pools ranges of values in parallel and merges only the resulting bins.
    """
    if rows.isEmpty():
        return rows.withColumn("fitted_rate", F.lit(None).cast("double"))
    points = summarize(rows, feature_col, label=F.avg(TARGET), weight=F.count("*"))
    estimator = IsotonicRegression(
        featuresCol=feature_col, weightCol="weight", predictionCol="fitted_rate"
    )
    return estimator.fit(points).transform(rows)


def monotone_risk_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit default risk as a non-decreasing function of the debt ratio of active bureau credits."""
    ratio_col = "bureau_active_debt_ratio"
    matrix = load_matrix(spark, input_dir, blocks=[BUREAU_FEATURES])
    # Adding zero normalises -0.0 to 0.0; the fitted model would otherwise treat them as distinct.
    debt_ratio = (round_for_comparison(ratio_col) + 0.0).alias("debt_ratio")
    labelled = (
        filter_not_null(matrix, ratio_col)
        .where(is_labelled())
        .select(CLIENT_ID, TARGET, debt_ratio)
    )
    return with_monotone_rate(materialize(labelled), "debt_ratio").drop(TARGET)
