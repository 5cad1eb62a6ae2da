"""Exact metrics (ROC AUC, KS) for how well a value separates defaults from good clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import weighted_mean
from lendloom.operators.grouping import Keys, key_list, summarize
from lendloom.operators.running import running_totals


def class_separation(
    df: DataFrame, by: Keys, value_col: str, label_col: str
) -> DataFrame:
    """Compute per-group counts and means for labels 0 and 1, the ROC AUC and the KS statistic.

    Values must be non-null. Ties count as half and are aggregated into one row before sorting.
    Metrics that depend on a missing class are null.
    """
    counts = summarize(
        df,
        [*key_list(by), value_col],
        goods=F.count_if(F.col(label_col) == 0),
        defaults=F.count_if(F.col(label_col) == 1),
    )
    agg_spec = {"goods": "sum", "defaults": "sum"}
    running_counts = running_totals(counts, by, [value_col], agg_spec)

    goods = F.col("goods")
    defaults = F.col("defaults")
    good_fraction_below = F.try_divide(
        F.col("running_goods") - goods / 2, "total_goods"
    )
    good_cdf = F.try_divide("running_goods", "total_goods")
    default_cdf = F.try_divide("running_defaults", "total_defaults")
    return summarize(
        running_counts,
        by,
        good_count=F.sum(goods),
        default_count=F.sum(defaults),
        mean=weighted_mean(value_col, goods + defaults),
        good_mean=weighted_mean(value_col, goods),
        default_mean=weighted_mean(value_col, defaults),
        auc=F.try_divide(F.sum(defaults * good_fraction_below), F.sum(defaults)),
        ks=F.max(F.abs(good_cdf - default_cdf)),
    )
