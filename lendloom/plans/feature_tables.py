"""Jobs that each build one feature table.

Every job reads its sources from ``input_dir``, as Parquet or as CSV files with a header, and
rejects input that lacks required columns. It writes its table under ``output_dir``, overwriting
any previous output, records the row and column counts, and returns the written rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from lendloom.features import bureau, catalog
from lendloom.features.loading import MATRIX_TABLE, load_feature_tables, get_provenance
from lendloom.features.matrix import build_feature_matrix, unpivot_matrix
from lendloom.features.point_in_time import build_point_in_time_matrix
from lendloom.sources.schemas import BUREAU, BUREAU_BALANCE, SOURCES, require_sources
from lendloom.sources.store import publish
from lendloom.sources.tables import read_source, read_sources

log = logging.getLogger(__name__)


def _build_and_publish(
    table: catalog.FeatureTable,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
) -> DataFrame:
    provenance = get_provenance(spark, input_dir, table.sources)
    sources = require_sources(read_sources(spark, input_dir, *table.sources))
    return publish(table.build(sources), output_dir, table.name, provenance)


def bureau_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 13 features per client on the volume, recency, arrears and debt of bureau credits."""
    return _build_and_publish(catalog.BUREAU_FEATURES, spark, input_dir, output_dir)


def bureau_balance_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 7 features per bureau loan on history length and delinquency."""
    return _build_and_publish(catalog.LOAN_FEATURES, spark, input_dir, output_dir)


def bureau_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 17 features per client, aggregating monthly bureau history by loan, then by client."""
    return _build_and_publish(catalog.BUREAU_ROLLUP, spark, input_dir, output_dir)


def previous_application_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 18 features per client on previous application outcomes, recency and amounts."""
    return _build_and_publish(
        catalog.PREVIOUS_APPLICATION_FEATURES, spark, input_dir, output_dir
    )


def pos_cash_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 12 features per client on POS and cash loan delinquency and repayment progress."""
    return _build_and_publish(catalog.POS_CASH_FEATURES, spark, input_dir, output_dir)


def installments_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 10 features per client on late payments, underpayments, the last 90 days and trend."""
    return _build_and_publish(
        catalog.INSTALLMENTS_FEATURES, spark, input_dir, output_dir
    )


def loan_level_join(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every bureau credit joined with its loan-level and client-level features."""
    sources = require_sources(read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE))
    loans = bureau.build_loan_level(
        sources[BUREAU],
        catalog.LOAN_FEATURES.build(sources),
        catalog.BUREAU_FEATURES.build(sources),
    )
    return publish(loans, output_dir, bureau.LOAN_LEVEL.name)


def client_bureau_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loan_table: str | None = None,
) -> DataFrame:
    """Write 17 features per client, aggregated from loan-level rows using per-loan recency.

    If set, ``loan_table`` names a precomputed loan-level table in the input folder to use instead.
    """
    if loan_table:
        loans = read_source(spark, input_dir, bureau.LOAN_LEVEL.named(loan_table))
    else:
        sources = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
        loans = bureau.join_credit_history(
            sources[BUREAU], catalog.LOAN_FEATURES.build(sources)
        )
    features = bureau.build_client_bureau_features(loans)
    log.info("One row per client, with columns %s", ", ".join(features.columns))
    return publish(features, output_dir, "client_bureau_features")


def client_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications with all 70 client features and return the matrix in long format."""
    provenance = get_provenance(spark, input_dir, SOURCES)
    matrix = build_feature_matrix(require_sources(read_sources(spark, input_dir)))
    return unpivot_matrix(publish(matrix, output_dir, MATRIX_TABLE, provenance))


def point_in_time_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the client matrix using only history known at decision time, to avoid data leakage."""
    matrix = build_point_in_time_matrix(require_sources(read_sources(spark, input_dir)))
    return unpivot_matrix(publish(matrix, output_dir, "point_in_time_features"))


def export_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = catalog.POS_CASH_FEATURES.name,
) -> DataFrame:
    """Write a feature table sorted by key, so that a point lookup reads only one row group."""
    definition = catalog.get_feature_table(table)
    features = load_feature_tables(spark, input_dir, definition)[definition]
    return publish(features.orderBy(definition.key), output_dir, f"{table}_by_key")
