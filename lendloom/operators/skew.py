"""Data skew detection and hot key handling."""

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.operators.grouping import Keys, key_list

# Row count above which a key is considered hot.
HOT_ROWS = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is
# processed as a regular key.
MAX_HOT_KEYS = 10_000

# A task running chained aggregations holds its rows once per aggregation, about 1 KB per row in total.
ROWS_PER_TASK = 500_000

# Counting by hash bucket instead of by key shuffles at most this many rows per task.
KEY_BUCKETS = 4096


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether Spark's size estimate multiplied by ``times`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        times * int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def is_tiny(df: DataFrame) -> bool:
    """Check whether processing all rows in one task would be cheaper than handling skew."""
    return fits_broadcast(df, times=3)


def find_hot_keys(
    rows: DataFrame, on: Keys, hot_rows: int | None = None
) -> DataFrame | None:
    """Eagerly count rows per key and return the hot keys with a broadcast hint, or None if none.

    ``_splits`` is the number of splits needed to bring a key within the threshold. Null can also be
    a hot key.
    """
    keys = key_list(on)
    count = F.col("count")
    threshold = hot_rows or HOT_ROWS
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .where(count > threshold)
        .orderBy(count.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.ceil(count / threshold).cast("int").alias("_splits"))
    )
    arrow_table = hot_keys.toArrow()
    if not len(arrow_table):
        return None
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema))


def _find_skew_candidates(
    rows: DataFrame, keys: list[str], hot_rows: int | None
) -> tuple[int, DataFrame]:
    """Eagerly count rows per hash bucket; return the total and the rows that may have hot keys.

    Candidates are rows in buckets that exceed the average size by more than the hot key threshold.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    threshold = total / KEY_BUCKETS + (hot_rows or HOT_ROWS)
    return total, rows.where(
        bucket.isin(
            [bucket_id for bucket_id, size in sizes.items() if size > threshold]
        )
    )


def _task_count(rows: DataFrame, total: int, rows_per_task: int | None) -> int:
    """Return the number of tasks needed for ``total`` rows, with at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(total / (rows_per_task or ROWS_PER_TASK)))


def aggregate_with_skew_handling(
    rows: DataFrame,
    on: Keys,
    transform: Callable[[DataFrame], DataFrame],
    hot_rows: int | None = None,
    rows_per_task: int | None = None,
    keys_from: DataFrame | None = None,
    extra_rows: int = 0,
) -> DataFrame:
    """Apply chained aggregations whose grouping keys all include ``on``, shuffling most rows once.

    Regular rows are repartitioned by key up front, and every step reuses that partitioning. Rows
    with hot keys, which may be null, skip the repartition so that partial aggregation reduces them
    before each shuffle.

    The partition count is derived from the row count. Spark would otherwise coalesce partitions by
    compressed size, which greatly underestimates the memory the aggregations need.

    If ``rows`` is expensive to compute, pass its source table as ``keys_from`` to count that
    instead. ``extra_rows`` accounts for rows added by a join when sizing the partitions.
    """
    keys = key_list(on)
    source_df = rows if keys_from is None else keys_from
    if is_tiny(source_df):
        return transform(rows.repartition(*keys))
    total, candidates_df = _find_skew_candidates(source_df, keys, hot_rows)
    hot_keys = find_hot_keys(candidates_df, keys, hot_rows)
    num_partitions = _task_count(rows, total + extra_rows, rows_per_task)
    if hot_keys is None:
        return transform(rows.repartition(num_partitions, *keys))
    is_hot = reduce(and_, (rows[key].eqNullSafe(hot_keys[key]) for key in keys))
    regular_df = rows.join(hot_keys, is_hot, "left_anti").repartition(
        num_partitions, *keys
    )
    return transform(regular_df).unionByName(
        transform(rows.join(hot_keys, is_hot, "left_semi"))
    )
