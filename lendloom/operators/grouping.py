"""Group-by helpers with named aggregations."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]

# Maps each partial aggregate column to the function used to merge it.
AggSpec = Mapping[str, Literal["sum", "min", "max"]]

AGG_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more key names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def summarize(df: DataFrame, by: Keys, /, **aggs: Column) -> DataFrame:
    """Return one row per group, with the keys followed by each aggregate named after its keyword."""
    keys = key_list(by)
    return df.groupBy(*keys).agg(*aggs.values()).toDF(*keys, *aggs)


def summarize_or_zero(df: DataFrame, by: Keys, /, **aggs: Column) -> DataFrame:
    """Like ``summarize``, but fill null or NaN numeric aggregates with 0.

    Key columns are not filled: Spark would lose track of the output partitioning, and a downstream
    join would need an extra shuffle.
    """
    return summarize(df, by, **aggs).fillna(0, list(aggs))


def merge_aggregates(df: DataFrame, by: Keys, agg_spec: AggSpec) -> DataFrame:
    """Merge partial aggregates into one row per group. The result can be merged again."""
    return summarize(
        df, by, **{name: AGG_FUNCTIONS[agg](name) for name, agg in agg_spec.items()}
    )


def _extreme_rows(
    df: DataFrame,
    by: Keys,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    keys = key_list(by)
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = summarize(df, keys, _row=agg_func(F.struct(*order_by, *other_cols)))
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def first_per_group(df: DataFrame, by: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return each group's first row by ``order_by``. Each task shuffles only one row per group."""
    return _extreme_rows(df, by, order_by, F.min)


def last_per_group(df: DataFrame, by: Keys, order_by: Sequence[str]) -> DataFrame:
    """Return each group's last row by ``order_by``, with nulls sorted first."""
    return _extreme_rows(df, by, order_by, F.max)
