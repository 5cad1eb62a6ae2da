"""Approximate statistics from bounded-size, mergeable sketches that avoid a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.features.installments import payment_delay
from lendloom.features.loading import load_matrix
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import union_by_name, to_long
from lendloom.reports.screening import feature_names
from lendloom.sources.schemas import (
    CLIENT_ID,
    CLIENT_HISTORY_SOURCES,
    INSTALLMENTS_PAYMENTS,
)
from lendloom.sources.tables import read_source, read_sources

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Quantile sketch size; keeps the rank error to about 0.15% or less.
QUANTILE_ACCURACY = 2000

# Distinct counts are exact up to 2**14, and have a standard error of 0.8% above that.
SKETCH_BITS = 14

HEAVY_HITTER_THRESHOLD = 0.001


def _client_rows(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    tables = read_sources(spark, input_dir, *CLIENT_HISTORY_SOURCES)
    history_df = union_by_name(
        source.conform(df, CLIENT_ID, *columns).withColumn(
            "table_name", F.lit(source.name)
        )
        for source, df in tables.items()
    )
    return filter_not_null(history_df, CLIENT_ID)


def approx_distinct_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct clients per source and month received, with subtotals and a grand total.

    One theta sketch is built per source and month; the totals are unions of those sketches.
    """
    history_df = _client_rows(spark, input_dir, "received_at")
    monthly_sketches_df = summarize(
        history_df.withColumn("month", F.trunc(F.to_date("received_at"), "month")),
        ["table_name", "month"],
        rows=F.count("*"),
        clients=F.theta_sketch_agg(CLIENT_ID, SKETCH_BITS),
    ).withColumn("received_month", F.date_format("month", "yyyy-MM"))
    client_estimate = F.theta_sketch_estimate(F.theta_union_agg("clients", SKETCH_BITS))
    return (
        monthly_sketches_df.cube("table_name", "received_month")
        .agg(F.sum("rows").alias("row_count"), client_estimate.alias("client_estimate"))
        .fillna("all")
    )


def feature_quantiles(
    matrix: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return an approximate quantile per feature and percentile, drawn from observed values."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    sketch = F.kll_sketch_agg_double("value", F.lit(QUANTILE_ACCURACY))
    quantiles_df = summarize(
        to_long(matrix, [], features),
        "feature",
        value_count=F.count("value"),
        quantiles=F.when(
            F.count("value") > 0, F.kll_sketch_get_quantile_double(sketch, fractions)
        ),
    )
    return (
        feature_names(matrix.sparkSession, features)
        .join(quantiles_df, "feature", "left")
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .withColumn("quantile", F.get("quantiles", F.col("index")))
        .select("feature", "percentile", "value_count", "quantile")
        .fillna(0, "value_count")
    )


def approx_feature_quantiles(
    spark: SparkSession, input_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of all 70 features to show their spread and tails."""
    return feature_quantiles(load_matrix(spark, input_dir), percentiles)


def approx_client_delay_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each client's median and 90th-percentile payment delay, both robust to outliers."""
    df = INSTALLMENTS_PAYMENTS.conform(
        read_source(spark, input_dir, INSTALLMENTS_PAYMENTS)
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return summarize(
        filter_not_null(df.withColumn("delay", payment_delay()), CLIENT_ID, "delay"),
        CLIENT_ID,
        delay_count=F.count("*"),
        delay_p50=quantiles[0],
        delay_p90=quantiles[1],
    )


def approx_heavy_clients(
    spark: SparkSession, input_dir: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find client IDs, such as pool accounts, with at least ``share`` of a history table's rows.

    Partial aggregation shuffles only one count per client per task, so exact counts are cheap.
    """
    history_df = _client_rows(spark, input_dir)
    client_counts_df = summarize(
        history_df, ["table_name", CLIENT_ID], row_estimate=F.count("*")
    )
    table_counts_df = summarize(
        client_counts_df, "table_name", table_rows=F.sum("row_estimate")
    )
    return client_counts_df.join(F.broadcast(table_counts_df), "table_name").where(
        F.col("row_estimate") / F.col("table_rows") >= share
    )
