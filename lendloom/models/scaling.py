"""Feature scaling: a signed log transform followed by standardisation."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendloom.functions.arrays import double_array_literal
from lendloom.functions.numeric import signed_log
from lendloom.models.dataset import FEATURE_VALUES
from lendloom.operators.grouping import summarize

# Features with a standard deviation below this are treated as constant.
MIN_SCALE = 1e-9


def feature_moments(df: DataFrame, **group_cols: Column) -> list[Row]:
    """Collect ``rows``, ``mean`` and ``variance`` of signed logs per group and feature ``pos``."""
    log_value = signed_log(F.zeroifnull("col"))
    exploded = df.select(
        *(col.alias(name) for name, col in group_cols.items()),
        F.posexplode(FEATURE_VALUES)
    )
    keys = [*group_cols, "pos"]
    aggregates = {
        "rows": F.count("*"),
        "mean": F.avg(log_value),
        "variance": F.var_pop(log_value),
    }
    return summarize(exploded, keys, **aggregates).collect()


@dataclass(frozen=True)
class Scaling:
    """Standardises the signed logarithm of each packed feature value, treating null as 0."""

    centers: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, num_features: int) -> "Scaling":
        """Compute each feature's mean and population standard deviation in one pass."""
        return cls.pooled(feature_moments(df), num_features)

    @classmethod
    def pooled(cls, moments: Iterable[Row], num_features: int) -> "Scaling":
        """Combine per-group ``feature_moments`` into a single scaling."""
        counts = [0] * num_features
        centers = [0.0] * num_features
        sum_sq_devs = [0.0] * num_features
        for *_, index, row_count, mean, variance in moments:
            delta = mean - centers[index]
            weight = row_count / (counts[index] + row_count)
            sum_sq_devs[index] += (
                row_count * variance + delta**2 * counts[index] * weight
            )
            centers[index] += delta * weight
            counts[index] += row_count
        scales = (
            math.sqrt(total / max(count, 1))
            for total, count in zip(sum_sq_devs, counts)
        )
        return cls(tuple(centers), tuple(scales))

    @property
    def factors(self) -> list[float]:
        """The inverse standard deviation of each feature, or 0 for a constant feature."""
        return [1 / scale if scale >= MIN_SCALE else 0.0 for scale in self.scales]

    def inputs(self) -> Column:
        """Return the standardised features as an array column."""
        centers = double_array_literal(self.centers)
        factors = double_array_literal(self.factors)

        def standardise(value: Column, index: Column) -> Column:
            return (signed_log(F.zeroifnull(value)) - centers[index]) * factors[index]

        return F.transform(FEATURE_VALUES, standardise)
