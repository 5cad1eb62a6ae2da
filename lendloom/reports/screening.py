"""Screening of the 70 features before modelling: predictive power, redundancy and stability.

Ranks and deciles are exact. Rows are first aggregated by value, and the distinct values are
ranked in blocks, so no single task sorts an entire feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.labels import TARGET, is_default, is_labelled
from lendloom.features.loading import load_matrix
from lendloom.functions.aggregates import total
from lendloom.functions.arrays import array_sum
from lendloom.functions.numeric import round_for_comparison
from lendloom.operators.columns import filter_not_null
from lendloom.operators.correlation import pairwise_correlations
from lendloom.operators.grouping import first_per_group, summarize
from lendloom.operators.reshape import create_local_frame, to_long
from lendloom.operators.running import running_totals
from lendloom.operators.separation import class_separation
from lendloom.scratch import materialize

DECILES = 10

# Added to every bin count to avoid log(0) for empty bins.
SMOOTHING = 0.5

BASELINE_END = "2025-01-01"
REDUNDANCY_THRESHOLD = 0.95


def feature_names(spark: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature, so that reports can include features with no values."""
    return create_local_frame(spark, zip(features), "feature string")


def _feature_values(
    matrix: DataFrame, ids: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return to_long(matrix, ids, features).withColumn(
        "value", round_for_comparison("value")
    )


def _decile(count_below: Column, count: Column) -> Column:
    """Return the decile (1-10) of a value above ``count_below`` of ``count`` values; 0 if null."""
    index = F.when(
        count > 0, F.call_function("div", count_below * DECILES, count)
    ).otherwise(0)
    return (
        F.when(F.isnull("value"), 0)
        .otherwise(F.least(index + 1, F.lit(DECILES)))
        .cast("int")
    )


def _with_deciles(counts: DataFrame, weight: Column, order: Sequence[str]) -> DataFrame:
    """Add ``bin``, each value's weighted decile among its feature's non-null values."""
    weighted_df = counts.withColumn(
        "weight", F.when(F.isnull("value"), 0).otherwise(weight)
    )
    ranked_df = running_totals(weighted_df, "feature", order, {"weight": "sum"})
    count_below = F.col("running_weight") - F.col("weight")
    return ranked_df.withColumn("bin", _decile(count_below, F.col("total_weight")))


def separation_by_feature(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute class counts and means, ROC AUC and the KS statistic for each feature."""
    values_df = _feature_values(matrix.where(is_labelled()), [TARGET], features)
    metrics_df = class_separation(
        filter_not_null(values_df, "value"), "feature", "value", TARGET
    )
    return (
        feature_names(matrix.sparkSession, features)
        .join(metrics_df.drop("mean"), "feature", "left")
        .fillna(0, ["good_count", "default_count"])
    )


def information_values(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute default rate and weight of evidence per decile, and information value per feature."""
    counts_df = summarize(
        _feature_values(matrix.where(is_labelled()), [TARGET], features),
        ["feature", "value"],
        goods=F.count_if(~is_default()),
        defaults=F.count_if(is_default()),
    )
    binned_df = _with_deciles(
        counts_df, F.col("goods") + F.col("defaults"), order=["value"]
    )
    bin_stats_df = summarize(
        binned_df,
        ["feature", "bin"],
        min_value=F.min("value"),
        max_value=F.max("value"),
        good_count=F.sum("goods"),
        default_count=F.sum("defaults"),
        default_rate=F.sum("defaults") / (F.sum("goods") + F.sum("defaults")),
    )
    feature_window = Window.partitionBy("feature")
    good_share, default_share = (
        smoothed / F.sum(smoothed).over(feature_window)
        for smoothed in (
            F.col("good_count") + SMOOTHING,
            F.col("default_count") + SMOOTHING,
        )
    )
    return (
        bin_stats_df.withColumns(
            {
                "woe": F.log(good_share / default_share),
                "gap": good_share - default_share,
            }
        )
        .withColumn(
            "information_value", F.sum(F.col("gap") * F.col("woe")).over(feature_window)
        )
        .drop("gap")
    )


def _stability_index(bins: Column, baseline_bins: Column) -> Column:
    """Compute the population stability index (PSI) between two arrays of bin counts."""

    def normalize(counts: Column) -> Column:
        smoothed = F.transform(counts, lambda count: count + SMOOTHING)
        return F.transform(smoothed, lambda count: count / array_sum(smoothed))

    terms = F.zip_with(
        normalize(bins), normalize(baseline_bins), lambda p, q: (p - q) * F.log(p / q)
    )
    return array_sum(terms)


def drift_by_quarter(
    matrix: DataFrame,
    baseline_end: str = BASELINE_END,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the PSI per feature and post-baseline quarter, using the baseline deciles as bins."""
    is_after_baseline = F.col("decided_at") >= F.lit(baseline_end).cast("timestamp_ntz")
    with_quarter_df = filter_not_null(matrix, "decided_at").withColumn(
        "quarter_start",
        F.when(is_after_baseline, F.trunc(F.to_date("decided_at"), "quarter")),
    )
    counts_df = summarize(
        _feature_values(with_quarter_df, ["quarter_start"], features),
        ["feature", "value", "quarter_start"],
        rows=F.count("*"),
    ).withColumn("in_baseline", F.isnull("quarter_start"))
    row_count = F.col("rows")
    in_baseline = F.col("in_baseline")
    # Sort the baseline row last among ties, so each row's rank counts only strictly smaller values.
    binned_df = _with_deciles(
        counts_df,
        F.when(in_baseline, row_count).otherwise(0),
        ["value", "in_baseline", "quarter_start"],
    )
    bin_counts = [
        total(F.when(F.col("bin") == index, row_count)) for index in range(DECILES + 1)
    ]
    histograms_df = summarize(
        binned_df,
        ["feature", "quarter_start", "in_baseline"],
        application_count=F.sum(row_count),
        bins=F.array(*bin_counts),
    )
    baseline = F.max(F.when(in_baseline, F.col("bins"))).over(
        Window.partitionBy("feature")
    )
    quarters_df = filter_not_null(
        histograms_df.withColumn("baseline", baseline), "quarter_start", "baseline"
    )
    psi = _stability_index(F.col("bins"), F.col("baseline"))
    return quarters_df.select(
        "feature", "quarter_start", "application_count", psi.alias("psi")
    )


def feature_target_screening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well each feature alone separates defaulters from other applicants."""
    return separation_by_feature(load_matrix(spark, input_dir))


def feature_information_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each feature's default rate by decile, weight of evidence and information value."""
    return information_values(load_matrix(spark, input_dir))


def feature_drift(
    spark: SparkSession, input_dir: str, baseline_end: str = BASELINE_END
) -> DataFrame:
    """Report each feature's quarterly distribution drift relative to a baseline period."""
    return drift_by_quarter(
        load_matrix(spark, input_dir, extra=["decided_at"]), baseline_end
    )


def feature_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of all features and the label, to find redundant features."""
    return pairwise_correlations(load_matrix(spark, input_dir), [*FEATURES, TARGET])


def redundant_features(
    spark: SparkSession, input_dir: str, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """For each feature, find the top-ranked highly correlated feature that outranks it, if any.

    Features are ranked by Gini coefficient against the label, with ties broken alphabetically.
    Those with a null ``covered_by`` form a shortlist in which no pair's absolute correlation
    reaches ``threshold``.
    """
    matrix = materialize(load_matrix(spark, input_dir))
    gini = round_for_comparison(F.zeroifnull(F.abs(2 * F.col("auc") - 1)))
    gini_df = materialize(
        separation_by_feature(matrix).select("feature", gini.alias("gini"))
    )
    correlated_df = pairwise_correlations(matrix, FEATURES).where(
        F.abs("correlation") >= threshold
    )
    symmetric_pairs = F.stack(
        F.lit(2), "feature_a", "feature_b", "feature_b", "feature_a"
    )
    candidates_df = (
        correlated_df.select(
            symmetric_pairs.alias("feature", "covered_by"), "correlation"
        )
        .join(gini_df, "feature")
        .join(
            gini_df.selectExpr("feature AS covered_by", "-gini AS weakness"),
            "covered_by",
        )
        .where("weakness < -gini OR (weakness = -gini AND covered_by < feature)")
    )
    best_df = first_per_group(candidates_df, "feature", ["weakness", "covered_by"])
    return gini_df.join(
        best_df.select("feature", "covered_by", "correlation"), "feature", "left"
    )
