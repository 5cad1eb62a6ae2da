"""Confidence intervals for the mean of each group."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize

Z_95 = 1.96
NUM_RESAMPLES = 1000

# Maximum number of random weights a task holds in memory at once.
_MAX_DRAWS_PER_BATCH = 2_000_000

Frames = Iterator[pd.DataFrame]


def mean_with_interval(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Compute ``value_count``, ``mean`` and a normal 95% confidence interval per group.

    The interval is null for groups with fewer than two values.
    """
    mean = F.avg(value_col)
    margin = Z_95 * F.try_divide(F.stddev_samp(value_col), F.sqrt(F.count(value_col)))
    return summarize(
        df,
        by,
        value_count=F.count(value_col),
        mean=mean,
        ci_low=mean - margin,
        ci_high=mean + margin,
    )


def _resample_totals(num_resamples: int, seed: int) -> Callable[[Frames], Frames]:
    """Build a ``mapInPandas`` function that yields partial counts and sums per group and resample."""
    chunk_size = max(1, _MAX_DRAWS_PER_BATCH // num_resamples)

    def resample_partition(batches: Frames) -> Frames:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        totals = defaultdict(lambda: np.zeros((2, num_resamples)))
        for batch in batches:
            for (group, _), rows in batch.groupby(
                ["group", np.arange(len(batch)) // chunk_size]
            ):
                weights = rng.poisson(rows["copies"], (num_resamples, len(rows)))
                totals[group] += [
                    weights.sum(axis=1),
                    weights @ rows["value"].to_numpy(),
                ]
        for group, (size, total) in totals.items():
            yield pd.DataFrame(
                {
                    "group": group,
                    "resample": range(num_resamples),
                    "size": size,
                    "total": total,
                }
            )

    return resample_partition


def mean_with_bootstrap(
    df: DataFrame,
    by: str,
    value_col: str,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and a bootstrap 95% confidence interval per group.

    ``by`` must be a string column. Groups with a null key or only null values are omitted.

    Uses the Poisson bootstrap: each row gets an independent Poisson(1) weight in each resample, so
    resamples match the group's size on average and no group has to be collected into one task.
    Duplicate values are counted first and share one draw, with their count as the Poisson mean.
    """
    x = F.col(value_col)
    counts = summarize(
        filter_not_null(df, by, value_col), [by, value_col], copies=F.count("*")
    )
    partials = (
        counts.sortWithinPartitions(by, value_col)
        .toDF("group", "value", "copies")
        .mapInPandas(
            _resample_totals(num_resamples, seed),
            "group string, resample long, size double, total double",
        )
        .withColumnRenamed("group", by)
    )
    means = summarize(
        partials, [by, "resample"], mean=F.try_divide(F.sum("total"), F.sum("size"))
    )
    bounds = summarize(means, by, bounds=F.percentile("mean", [0.025, 0.975]))
    stats = summarize(
        df, by, value_count=F.count(x), mean=F.avg(x), low=F.min(x), high=F.max(x)
    )

    def clamp_bound(index: int) -> Column:
        # Floating-point error must not push a mean of equal values outside their range.
        return F.least(F.greatest(F.col("bounds")[index], "low"), "high")

    return stats.join(bounds, by).select(
        by,
        "value_count",
        "mean",
        clamp_bound(0).alias("ci_low"),
        clamp_bound(1).alias("ci_high"),
    )
