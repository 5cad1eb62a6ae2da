"""Views of source rows and computed features for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features import bureau, catalog
from lendloom.features.loading import load_feature_tables
from lendloom.operators.joins import lookup_join, filter_by_keys
from lendloom.operators.reshape import first_rows, union_by_name, to_long
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    CONTRACT_ID,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
)
from lendloom.sources.tables import read_source, read_sources

EXAMPLE_CLIENT = 190334
PREVIEW_ROWS = 5


def application_preview(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``rows`` applications, ordered by client ID."""
    applications_df = APPLICATION.conform(read_source(spark, input_dir, APPLICATION))
    return first_rows(applications_df, CLIENT_ID, rows)


def payment_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all installments sorted by client, due day and contract, with nulls last."""
    df = INSTALLMENTS_PAYMENTS.conform(
        read_source(spark, input_dir, INSTALLMENTS_PAYMENTS)
    )
    return df.orderBy(
        *map(F.asc_nulls_last, (CLIENT_ID, "days_instalment", CONTRACT_ID))
    )


def _preview(features: DataFrame, table: catalog.FeatureTable, rows: int) -> DataFrame:
    id_columns = {
        "table_name": F.lit(table.name),
        "position": F.row_number().over(Window.orderBy(F.asc_nulls_last(table.key))),
        "key_value": F.col(table.key),
    }
    preview_df = first_rows(features, table.key, rows).withColumns(id_columns)
    return to_long(preview_df, list(id_columns), table.features)


def feature_table_preview(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by key from each of the six feature tables, in long format."""
    tables = load_feature_tables(spark, input_dir, *catalog.FEATURE_TABLES)
    return union_by_name(_preview(df, table, rows) for table, df in tables.items())


def client_lookup(
    spark: SparkSession, input_dir: str, client: int = EXAMPLE_CLIENT
) -> DataFrame:
    """Return one client's loan-level rows, filtering to that client before aggregating."""
    tables = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
    credits_df = BUREAU.conform(tables[BUREAU]).where(F.col(CLIENT_ID) == client)
    balance_df = filter_by_keys(
        BUREAU_BALANCE.conform(tables[BUREAU_BALANCE]), credits_df, LOAN_ID
    )
    loans_df = lookup_join(
        credits_df.select(CLIENT_ID, LOAN_ID),
        bureau.build_loan_features(balance_df),
        LOAN_ID,
    )
    client_features_df = bureau.build_bureau_features(credits_df)
    return loans_df.join(F.broadcast(client_features_df), CLIENT_ID, "left")


def client_feature_card(
    spark: SparkSession, input_dir: str, clients: Sequence[int] = ()
) -> DataFrame:
    """Return features in long format for the given clients, or for all clients by default."""
    tables = load_feature_tables(spark, input_dir, *catalog.CLIENT_FEATURE_TABLES)
    long_df = union_by_name(
        to_long(
            df.withColumn("block", F.lit(table.name)),
            [CLIENT_ID, "block"],
            table.features,
        )
        for table, df in tables.items()
    )
    return long_df.where(F.col(CLIENT_ID).isin(*clients)) if clients else long_df
