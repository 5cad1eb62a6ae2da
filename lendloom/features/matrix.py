"""Client feature matrix: one row per application, with all 70 client features."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lendloom.features.catalog import (
    CLIENT_FEATURE_TABLES,
    FEATURES,
    FeatureTable,
    build_tables,
)
from lendloom.operators.joins import left_join_all
from lendloom.operators.reshape import to_long
from lendloom.operators.skew import fits_broadcast
from lendloom.sources.schemas import APPLICATION, CLIENT_ID, Tables

# A small application file is read as one partition, but the joins make its rows 15x wider.
MIN_TASKS = 8


def assemble_matrix(
    application: DataFrame, feature_dfs: Iterable[DataFrame], extra: Sequence[str] = ()
) -> DataFrame:
    """Left-join feature tables onto the required and ``extra`` application columns.

    Features stay null for unmatched clients, which distinguishes "no history" from "all zeros".
    """
    spine = APPLICATION.conform(application, *APPLICATION.required, *extra)
    if fits_broadcast(spine):
        spine = spine.repartition(MIN_TASKS, CLIENT_ID)
    return left_join_all(spine, feature_dfs, CLIENT_ID)


def build_feature_matrix(
    tables: Tables,
    extra: Sequence[str] = (),
    feature_tables: Sequence[FeatureTable] = CLIENT_FEATURE_TABLES,
) -> DataFrame:
    """Build the feature matrix from the source tables.

    Each feature table is already partitioned by client ID after aggregation, so only the
    applications are shuffled for the joins.
    """
    return assemble_matrix(
        tables[APPLICATION], build_tables(feature_tables, tables), extra
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix to one row per application and feature."""
    return to_long(matrix, list(APPLICATION.required), FEATURES)
