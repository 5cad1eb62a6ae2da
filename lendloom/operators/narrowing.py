"""Lossless downcasting of numeric columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.operators.columns import FLOATING_TYPES, INTEGER_TYPES, clean_value
from lendloom.operators.reshape import aggregate_to_rows

# Bit width of each integer type. A type is chosen only if all values are strictly within its range.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def numeric_columns(frame: DataFrame) -> dict[str, str]:
    """Return the integer and floating-point columns with their types, in schema order."""
    numeric_types = (*INTEGER_TYPES, *FLOATING_TYPES)
    return {
        name: data_type
        for name, data_type in frame.dtypes
        if data_type in numeric_types
    }


def _range_stats(name: str, data_type: str) -> dict[str, Column]:
    value = clean_value(name, data_type).cast("double")
    is_floating = data_type in FLOATING_TYPES
    return {
        "column_name": F.lit(name),
        "source_type": F.lit(data_type),
        "value_count": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "fits_float": (
            F.bool_and(value.cast("float") == value) if is_floating else F.lit(False)
        ),
    }


def _narrowest_type() -> Column:
    source_type = F.col("source_type")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    target_type = (
        F.when(F.col("value_count") == 0, source_type)
        .when(F.col("fits_float"), "float")
        .when(source_type.isin(*FLOATING_TYPES), "double")
    )
    for data_type, bits in INTEGER_BITS.items():
        limit = 2 ** (bits - 1)
        target_type = target_type.when(
            (min_value > -limit) & (max_value < limit - 1), data_type
        )
    return target_type.otherwise("bigint")


def column_ranges(frame: DataFrame) -> DataFrame:
    """Return one row per numeric column with its range and narrowest type, in a single pass."""
    rows = [
        _range_stats(name, data_type)
        for name, data_type in numeric_columns(frame).items()
    ]
    return (
        aggregate_to_rows(frame, rows)
        .withColumn("narrow_type", _narrowest_type())
        .drop("fits_float")
    )


def downcast_numeric(frame: DataFrame) -> DataFrame:
    """Cast each numeric column to its narrowest type. NaN becomes null; no other value changes.

    The types depend on the data, so this eagerly runs one aggregation over the whole DataFrame.
    """
    if not numeric_columns(frame):
        return frame
    return frame.withColumns(
        {
            row.column_name: clean_value(row.column_name, row.source_type).cast(
                row.narrow_type
            )
            for row in column_ranges(frame).collect()
        }
    )
