"""Joins that handle skewed join keys."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from lendloom.functions.naming import quoted
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import Keys, key_list
from lendloom.operators.skew import find_hot_keys, fits_broadcast, is_tiny
from lendloom.scratch import materialize

# Maximum number of keys to push down as an IN filter, which lets Parquet skip row groups.
MAX_PUSHDOWN_KEYS = 1000


def _join(
    df: DataFrame, lookup: DataFrame, on: Keys, how: str, may_broadcast: bool
) -> DataFrame:
    return df.join(lookup if may_broadcast else lookup.hint("merge"), key_list(on), how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    ``how`` is left, inner, left_semi or left_anti. Rows per key are counted eagerly unless ``df``
    is tiny or Spark will broadcast the lookup. Hot keys are salted; if there are none, a regular
    join reuses the existing partitioning of both sides.

    If ``df`` is expensive to compute, pass its source table as ``keys_from``. Only the key column
    is read for the count.

    Spark estimates size from compressed files and ignores rows added by an explode. If it badly
    underestimates a side, set ``may_broadcast=False`` to force a sort-merge join.
    """
    if is_tiny(df) or (may_broadcast and fits_broadcast(lookup)):
        return _join(df, lookup, on, how, may_broadcast)
    return salted_join(
        df, lookup, on, how, keys_from=keys_from, may_broadcast=may_broadcast
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    hot_rows: int | None = None,
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join with salting to distribute each hot key, including null, across multiple tasks.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, as most lookups here do. Only lookup rows with hot keys are replicated. The salt is
    derived from a row's keys and its integer, date and timestamp columns, plus its partition ID to
    separate duplicate rows. All of these are stable across task retries.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    keys = key_list(on)
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, keys, hot_rows)
    if hot_keys is None:
        return _join(df, lookup, keys, how, may_broadcast)
    exact_types = (IntegralType, DateType, TimestampNTZType)
    salt_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, exact_types)
    ]
    raw_salt = F.hash(*keys, *salt_cols).cast("long") + F.spark_partition_id()
    num_splits = F.coalesce("_splits", F.lit(1))
    has_null_key = reduce(or_, map(F.isnull, keys))
    salted = df.withColumn("_salt", raw_salt).join(hot_keys, keys, "left")
    salted = salted.withColumn(
        "_salt",
        F.when(has_null_key, F.col("_salt")).otherwise(F.pmod("_salt", num_splits)),
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    joined = _join(
        salted, replicated_lookup.drop("_splits"), [*keys, "_salt"], how, may_broadcast
    )
    return joined.drop("_splits", "_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``.

    For large inputs, the keys are materialized first. A small key set is pushed down as an IN
    filter, and a large one as a range filter before a semi join. Both enable data skipping on a
    table sorted by the key.
    """
    keys = filter_not_null(keys_df.select(key), key)
    if fits_broadcast(df) and fits_broadcast(keys):
        return df.join(keys, key, "left_semi").select(*df.columns)
    keys = materialize(keys.distinct())
    key_values = [row[key] for row in keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.where(F.col(key).isin(key_values))
    in_range = df.where(F.col(key).between(*keys.agg(F.min(key), F.max(key)).first()))
    return lookup_join(in_range, keys, key, "left_semi").select(*df.columns)


def left_join_all(base_df: DataFrame, dfs: Iterable[DataFrame], on: Keys) -> DataFrame:
    """Left-join each DataFrame to ``base_df``. All must be unique on the key, which rules out skew."""
    return reduce(lambda acc, df: acc.join(df, key_list(on), "left"), dfs, base_df)
