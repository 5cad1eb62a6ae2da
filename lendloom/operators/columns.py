"""Column validation, selection and type casting."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.naming import quoted
from lendloom.functions.numeric import (
    is_whole_number,
    nan_to_null,
    parse_double,
    parse_integer,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Mapping[str, Iterable[str]]):
        self.missing = {name: sorted(columns) for name, columns in missing.items()}
        super().__init__(
            "; ".join(
                f"{name} lacks required columns: {', '.join(columns)}"
                for name, columns in self.missing.items()
            )
        )


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the columns missing from ``df``, sorted. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    return sorted(name for name in columns if name.lower() not in existing)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "input"
) -> None:
    """Raise ``MissingColumnsError`` if any column is missing. Checks the schema only."""
    missing = missing_columns(df, columns)
    if missing:
        raise MissingColumnsError({table_name: missing})


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*(name for name in columns if not missing_columns(df, [name])))


def clean_value(column: str, data_type: str) -> Column:
    """Return the column with NaN replaced by null."""
    name = quoted(column)
    return nan_to_null(name) if data_type in FLOATING_TYPES else F.col(name)


def coerce(column: str, source_type: str, target_type: str) -> Column:
    """Cast the column to ``target_type``; NaN and values that do not convert exactly become null."""
    value = clean_value(column, source_type)
    if source_type == target_type:
        return value
    if source_type == "string" and target_type == "double":
        return parse_double(value)
    if source_type == "string" and target_type in INTEGER_TYPES:
        return parse_integer(value, target_type)
    if source_type in FLOATING_TYPES and target_type in INTEGER_TYPES:
        return F.when(is_whole_number(value), value.try_cast(target_type))
    return value.try_cast(target_type)


def conform(
    df: DataFrame,
    types: Mapping[str, str],
    table_name: str = "input",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns as is, then those in ``types`` cast to type. All are required."""
    keep = list(keep)
    require_columns(df, [*keep, *types], table_name)
    source_types = {column.lower(): data_type for column, data_type in df.dtypes}
    cast_cols = [
        coerce(column, source_types[column.lower()], target)
        for column, target in types.items()
    ]
    return df.select(*map(quoted, keep), *cast_cols).toDF(*keep, *types)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
