"""Aggregate rows to one value per step of a series, such as the months of a loan.

A plain aggregation would shuffle almost every row, since few steps repeat, and a window over the
series would shuffle them again. Instead, 16 consecutive steps are shuffled as one packed row:
``first_step`` and an array with one slot per step, which is null if the step has no value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import Keys, key_list, summarize

STEPS_PER_ROW = 16
FIRST_STEP = "first_step"


def map_slots(template: str) -> Column:
    """Build an array with one SQL expression per slot, replacing ``{slot}`` with the slot index."""
    slot_exprs = (template.format(slot=slot) for slot in range(STEPS_PER_ROW))
    return F.expr(f"array({', '.join(slot_exprs)})")


def pack_maxima(
    df: DataFrame, by: Keys, step_col: str, output_col: str, value: Column
) -> DataFrame:
    """Compute the maximum value per integer step and pack the results into ``output_col`` arrays."""
    slot = F.pmod(step_col, F.lit(STEPS_PER_ROW))
    slotted_df = df.withColumns(
        {FIRST_STEP: F.col(step_col) - slot, "_slot": slot.cast("int"), "_value": value}
    )
    maxima = map_slots("max(_value) FILTER (WHERE _slot = {slot})")
    return summarize(slotted_df, [*key_list(by), FIRST_STEP], **{output_col: maxima})


def unpack(packed_df: DataFrame, by: Keys, step_col: str, value_col: str) -> DataFrame:
    """Explode packed rows into one row per non-null slot, preserving the partitioning."""
    keys = key_list(by)
    exploded_df = packed_df.select(
        *keys, FIRST_STEP, F.posexplode_outer(value_col).alias("_slot", "_value")
    )
    return filter_not_null(exploded_df, "_value").select(
        *keys,
        (F.col(FIRST_STEP) + F.col("_slot")).alias(step_col),
        F.col("_value").alias(value_col),
    )


def max_per_step(
    df: DataFrame, by: Keys, step_col: str, output_col: str, value: Column
) -> DataFrame:
    """Return the maximum per series and step as ``output_col``, omitting steps with no value.

    The result is partitioned by series, so downstream windows need no further shuffle.
    """
    packed_df = pack_maxima(df, by, step_col, output_col, value)
    return unpack(packed_df.repartition(*key_list(by)), by, step_col, output_col)
