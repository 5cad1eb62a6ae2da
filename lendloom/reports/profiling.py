"""Profiling of the six source tables: sizes, ranges, missing values and column descriptions."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.naming import quoted
from lendloom.operators.columns import FLOATING_TYPES, INTEGER_TYPES, clean_value
from lendloom.operators.grouping import summarize
from lendloom.operators.narrowing import column_ranges
from lendloom.operators.reshape import (
    create_local_frame,
    union_by_name,
    aggregate_to_rows,
)
from lendloom.session import map_concurrently
from lendloom.sources.dictionaries import (
    parse_dictionary_records,
    with_delivered_descriptions,
    with_descriptions,
)
from lendloom.sources.schemas import CLIENT_ID, COLUMNS_DESCRIPTION, LOAN_ID
from lendloom.sources.tables import read_dictionary_files, read_source, read_sources


def _source_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {
        source.name: table.toDF(*map(str.lower, table.columns))
        for source, table in read_sources(spark, input_dir).items()
    }


def _profile_sources(
    spark: SparkSession, input_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = _source_tables(spark, input_dir)

    def profile_table(name: str) -> DataFrame:
        return profile(tables[name]).select(F.lit(name).alias("table_name"), "*")

    return union_by_name(map_concurrently(spark, profile_table, tables))


def shape(table: DataFrame) -> DataFrame:
    """Return one row with a table's shape, column names and distinct client (else loan) count."""
    return summarize(
        table,
        [],
        row_count=F.count("*"),
        column_count=F.lit(len(table.columns)),
        column_names=F.lit(",".join(table.columns)),
        distinct_keys=F.count_distinct(
            CLIENT_ID if CLIENT_ID in table.columns else LOAN_ID
        ),
    )


def _profile_type(tables: Sequence[DataFrame], data_type: str) -> DataFrame:
    """Profile all columns of one type, keyed by ``table`` index and ``pos`` within that type."""
    values_df = union_by_name(
        table.select(F.lit(table_index).alias("table"), F.posexplode(F.array(*columns)))
        for table_index, table in enumerate(tables)
        if (
            columns := [
                quoted(name) for name, dtype in table.dtypes if dtype == data_type
            ]
        )
    )
    value = F.col("col")
    frequency = F.col("copies")
    is_floating = data_type in FLOATING_TYPES
    is_nan = F.isnan(value) if is_floating else F.lit(False)
    is_zero = value == 0 if is_floating or data_type in INTEGER_TYPES else F.lit(False)
    return summarize(
        summarize(values_df, values_df.columns, copies=F.count("*")),
        ["table", "pos"],
        data_type=F.lit(data_type),
        row_count=F.sum(frequency),
        null_count=F.sum(F.when(F.isnull(value), frequency)),
        nan_count=F.sum(F.when(is_nan, frequency)),
        zero_count=F.sum(F.when(is_zero, frequency)),
        distinct_count=F.count_if(F.isnotnull(value) & ~is_nan),
    )


def profile_missing_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count nulls, NaNs, zeros and distinct values for each column of the given tables.

    Columns of the same type are unpivoted and counted by value. Multiple distinct counts in one
    aggregation would instead replicate every full row once per column.
    """
    dfs = list(tables.values())
    columns = []
    type_counts = Counter()
    for index, (table_name, table) in enumerate(tables.items()):
        for name, data_type in table.dtypes:
            columns.append(
                (table_name, name, index, data_type, type_counts[index, data_type])
            )
            type_counts[index, data_type] += 1
    columns_df = create_local_frame(
        spark,
        columns,
        "table_name string, column_name string, table int, data_type string, pos int",
    )
    counts_df = union_by_name(
        _profile_type(dfs, dtype)
        for dtype in sorted({dtype for _, dtype in type_counts})
    )
    return (
        columns_df.join(counts_df, ["table", "data_type", "pos"], "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "nan_count",
            "zero_count",
            "try_divide(null_count + nan_count, row_count) AS missing_share",
            "distinct_count",
        )
    )


def filled_counts(table: DataFrame) -> DataFrame:
    """Return one row per column with its count of non-null, non-NaN values."""
    aggregates = [
        {
            "column_name": F.lit(name),
            "filled_count": F.count(clean_value(name, data_type)),
        }
        for name, data_type in table.dtypes
    ]
    return aggregate_to_rows(table, aggregates)


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's row count, columns and exact number of distinct clients or loans."""
    return _profile_sources(spark, input_dir, shape)


def column_range_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each numeric source column's range and narrowest lossless type."""
    return _profile_sources(spark, input_dir, column_ranges)


def missing_value_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing, zero and distinct values per source column; features encode missing as 0."""
    return profile_missing_values(spark, _source_tables(spark, input_dir))


def describe_columns(
    spark: SparkSession, input_dir: str, dictionary_dir: str | None = None
) -> DataFrame:
    """List each source column with its non-missing count and data dictionary description.

    If ``dictionary_dir`` is set, its raw Windows-1252 files replace the typed dictionary table.
    """
    columns_df = _profile_sources(spark, input_dir, filled_counts)
    if dictionary_dir:
        records = parse_dictionary_records(read_dictionary_files(spark, dictionary_dir))
        return with_delivered_descriptions(columns_df, records)
    return with_descriptions(
        columns_df, read_source(spark, input_dir, COLUMNS_DESCRIPTION)
    )
