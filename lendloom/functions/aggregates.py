"""Aggregate expressions.

Each uses a fixed-size buffer that Spark partially aggregates before the shuffle, so skewed keys,
such as a client with a third of all rows, cost no more to aggregate than evenly distributed ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.flags import flag
from lendloom.functions.naming import ColumnOrName, as_column

SLOPE_TOLERANCE = 1e-12

TREND_TOTALS = (
    "coarse",
    "fine",
    "coarse_coarse",
    "coarse_fine",
    "fine_fine",
    "coarse_value",
    "fine_value",
)

# Quantization steps per time unit, used for the coarse component of a time value.
_TIME_STEPS = 256


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of the group's rows that meet the condition, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def any_flag(condition: Column) -> Column:
    """Return 1 if any row in the group meets the condition, otherwise 0."""
    return F.max(flag(condition))


def span(value: ColumnOrName) -> Column:
    """Return the range of the values (max minus min)."""
    return F.max(value) - F.min(value)


def ratio_of_totals(
    numerator: str, denominator: str, where: Column | None = None
) -> Column:
    """Return the ratio of two column sums, optionally filtered by ``where``; null if undefined."""
    if where is None:
        return F.try_divide(F.sum(numerator), F.sum(denominator))
    return F.try_divide(
        F.sum(F.when(where, F.col(numerator))), F.sum(F.when(where, F.col(denominator)))
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return ``sum(value * weight) / sum(weight)``, or null if the total weight is 0 or null."""
    return F.try_divide(total(as_column(value) * as_column(weight)), F.sum(weight))


def _zero_if_negligible(slope: Column) -> Column:
    return F.when(F.abs(slope) >= SLOPE_TOLERANCE, slope).otherwise(0.0)


def trend_slope(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the least-squares slope over non-null pairs, or 0 without two distinct times."""
    # Merging partial moments can give constant times a tiny variance, whereas min and max are exact.
    observed_time = F.when(F.isnotnull(value), as_column(time))
    return _zero_if_negligible(
        F.when(span(observed_time) > 0, F.regr_slope(value, time))
    )


def trend_terms(value: Column, time: Column) -> dict[str, Column]:
    """Return the per-row terms of ``TREND_TOTALS``, which can be summed in any order.

    Summing squared times would lose small differences between large times to rounding error. Each
    time is split into a coarse component, whose sums are exact in a double, and a small remainder.
    """
    coarse = F.rint(time * _TIME_STEPS) / _TIME_STEPS
    fine = time - coarse
    products = (
        coarse * coarse,
        coarse * fine,
        fine * fine,
        coarse * value,
        fine * value,
    )
    return dict(zip(TREND_TOTALS, (coarse, fine, *products), strict=True))


def slope_from_totals(count: str, value: str) -> Column:
    """Compute the least-squares slope from partial ``TREND_TOTALS``, row counts and value sums."""
    sums = {"coarse": F.sum("coarse"), "fine": F.sum("fine"), "value": F.sum(value)}

    def moment(left: str, right: str) -> Column:
        return F.sum(count) * F.sum(f"{left}_{right}") - sums[left] * sums[right]

    scaled_variance = (
        moment("coarse", "coarse")
        + 2 * moment("coarse", "fine")
        + moment("fine", "fine")
    )
    scaled_covariance = moment("coarse", "value") + moment("fine", "value")
    return _zero_if_negligible(F.try_divide(scaled_covariance, scaled_variance))


_AGG_FUNCTIONS = {
    "count": F.count,
    "sum": total,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


def build_aggregates(
    spec: Mapping[str, Sequence[str]], where: Column | None = None, prefix: str = ""
) -> dict[str, Column]:
    """Expand ``{column: [statistic, ...]}`` into aggregates named ``<prefix><column>_<statistic>``.

    Supports count, sum, mean, min and max. If ``where`` is given, only matching rows are included.
    """
    unknown = sorted(
        {stat for stats in spec.values() for stat in stats} - set(_AGG_FUNCTIONS)
    )
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {sorted(_AGG_FUNCTIONS)}"
        )
    aggregates = {}
    for column, stats in spec.items():
        values = column if where is None else F.when(where, F.col(column))
        aggregates |= {
            f"{prefix}{column}_{stat}": _AGG_FUNCTIONS[stat](values) for stat in stats
        }
    return aggregates
