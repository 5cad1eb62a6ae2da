"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import (
    AGG_FUNCTIONS,
    Keys,
    AggSpec,
    key_list,
    merge_aggregates,
)
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import union_by_name
from lendloom.operators.skew import is_tiny
from lendloom.scratch import materialize

_COMBINE = {
    "sum": lambda previous, current: F.coalesce(previous + current, previous, current),
    "min": F.least,
    "max": F.greatest,
}


def _window_aggregates(
    window: WindowSpec, agg_spec: AggSpec, frame_end: int
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{prefix}_{name}": AGG_FUNCTIONS[agg](name).over(window_spec)
        for name, agg in agg_spec.items()
        for prefix, window_spec in (("running", running_window), ("total", full_window))
    }


def running_totals(
    df: DataFrame,
    by: Keys,
    order_by: Sequence[str],
    agg_spec: AggSpec,
    block: Column | None = None,
) -> DataFrame:
    """Add ``running_<c>`` (up to and including the current row) and ``total_<c>`` (whole group).

    Each group is split into blocks, which are contiguous ranges of the sort order. Each block is
    sorted independently and combined with the aggregates of preceding blocks, so the group-wide
    window sees only one row per block. By default, blocks are range partitions, which stay balanced
    for any distribution. Pass a ``block`` expression that is non-decreasing in the sort order to
    avoid the range shuffle.

    Keys and blocks must be non-null, and ``order_by`` must have no ties.
    The input is eagerly materialized to scratch space; tiny inputs are not split into blocks.
    """
    keys, input_df = key_list(by), materialize(df)
    if is_tiny(input_df):
        return input_df.withColumns(
            _window_aggregates(
                Window.partitionBy(*keys).orderBy(*order_by), agg_spec, 0
            )
        )

    if block is None:
        partitioned_df = input_df.repartitionByRange(*keys, *order_by)
        blocks_df = materialize(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
    else:
        blocks_df = input_df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    before_block = _window_aggregates(
        Window.partitionBy(*keys).orderBy("_block"), agg_spec, -1
    )
    within_block = _window_aggregates(
        Window.partitionBy(*block_keys).orderBy(*order_by), agg_spec, 0
    )
    offsets = (
        merge_aggregates(blocks_df, block_keys, agg_spec)
        .withColumns(before_block)
        .drop(*agg_spec)
    )
    running_cols = {}
    for name, agg in agg_spec.items():
        column = f"running_{name}"
        running_cols[column] = _COMBINE[agg](F.col(column), within_block[column])
    combined = blocks_df.join(offsets, block_keys).withColumns(running_cols)
    return combined.select(*input_df.columns, *before_block)


def totals_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of_col: str,
    event_time_col: str,
    agg_spec: AggSpec,
) -> DataFrame:
    """Add point-in-time aggregates of each key's events, up to and including the row's timestamp.

    The aggregates are null if no events match. Both inputs are unioned into one timeline per key
    instead of being range-joined, so the work stays linear even when a key has many rows on both
    sides.
    """
    unioned_df = union_by_name(
        [
            events.select(key, F.col(event_time_col).alias(as_of_col), *agg_spec),
            df.select(key, as_of_col),
        ]
    )
    timeline = merge_aggregates(
        filter_not_null(unioned_df, key, as_of_col), [key, as_of_col], agg_spec
    )
    running_df = running_totals(
        timeline, key, [as_of_col], agg_spec, F.to_date(as_of_col)
    ).select(
        key, as_of_col, *(F.col(f"running_{name}").alias(name) for name in agg_spec)
    )
    return lookup_join(df, running_df, [key, as_of_col])
