"""Helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendloom.functions.arrays import names, to_double_array
from lendloom.functions.numeric import nan_to_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_long(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot feature columns into ``feature`` and ``value`` rows, keeping missing values.

    Unlike ``unpivot``, this keeps the wide row out of the generated code that runs per value. That
    code is then small enough for the JVM to JIT-compile, making aggregation twice as fast.
    """
    packed_df = df.select(
        *id_cols, F.transform(to_double_array(features), nan_to_null).alias("_values")
    )
    exploded_df = packed_df.select(*id_cols, F.posexplode_outer("_values"))
    feature_name = F.get(names(features), F.col("pos"))
    return exploded_df.select(
        *id_cols, feature_name.alias("feature"), F.col("col").alias("value")
    )


def aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in a single pass, globally or per group, and explode the results into rows.

    Each mapping defines one output row of literals and aggregates. All mappings must have the same
    keys in the same order.
    """
    structs = F.array(*(F.struct(*row.values()) for row in row_exprs))
    aggregated_df = df.groupBy(*by).agg(structs.alias("_rows"))
    return aggregated_df.select(*by, F.inline_outer("_rows")).toDF(*by, *row_exprs[0])


def first_rows(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the smallest keys, using a per-partition top-N instead of a full sort."""
    return df.orderBy(F.asc_nulls_last(key)).limit(num_rows)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from local rows, such as coefficients."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=fields.names), fields
    )
