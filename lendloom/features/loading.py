"""Load stored features for reports and models, rebuilding any that are missing or stale.

Writing the output of ``feature_build_run`` to the input directory lets downstream jobs reuse the
aggregated history until a source changes.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.features.catalog import CLIENT_FEATURE_TABLES, FeatureTable, build_tables
from lendloom.features.matrix import assemble_matrix
from lendloom.operators.joins import left_join_all
from lendloom.sources.schemas import APPLICATION, CLIENT_ID, Source
from lendloom.sources.store import Table
from lendloom.sources.tables import read_source, read_sources, get_source_fingerprints

log = logging.getLogger(__name__)

MATRIX_TABLE = "client_feature_matrix"


def get_required_sources(tables: Sequence[FeatureTable]) -> list[Source]:
    """Return the distinct sources that the given feature tables depend on."""
    return list(dict.fromkeys(source for table in tables for source in table.sources))


def get_provenance(
    spark: SparkSession, input_dir: str, sources: Iterable[Source]
) -> dict:
    """Return source fingerprints to store as table metadata. Call before reading the sources."""
    return {"sources": get_source_fingerprints(spark, input_dir, sources)}


def is_up_to_date(table: Table, input_dir: str, sources: Iterable[Source]) -> bool:
    """Return whether the table's stored fingerprints match the sources present in ``input_dir``."""
    if not table.exists():
        return False
    current_fingerprints = get_source_fingerprints(table.spark, input_dir, sources)
    if current_fingerprints.items() <= table.notes().get("sources", {}).items():
        log.info("Using the features stored in %s", table.path)
        return True
    log.warning(
        "Not using %s, whose sources have changed since it was built", table.path
    )
    return False


def load_feature_tables(
    spark: SparkSession, input_dir: str, *tables: FeatureTable
) -> dict[FeatureTable, DataFrame]:
    """Read up-to-date feature tables from ``input_dir`` and build the rest from their sources."""
    feature_dfs = {}
    for table in tables:
        stored_table = Table(spark, input_dir, table.name)
        if is_up_to_date(stored_table, input_dir, table.sources):
            feature_dfs[table] = stored_table.read()
    if tables_to_build := [table for table in tables if table not in feature_dfs]:
        sources = read_sources(spark, input_dir, *get_required_sources(tables_to_build))
        feature_dfs |= dict(
            zip(tables_to_build, build_tables(tables_to_build, sources))
        )
    return {table: feature_dfs[table] for table in tables}


def load_matrix(
    spark: SparkSession,
    input_dir: str,
    extra: Sequence[str] = (),
    blocks: Sequence[FeatureTable] = CLIENT_FEATURE_TABLES,
) -> DataFrame:
    """Load the matrix with at least the ``blocks`` features and ``extra`` application columns."""
    stored_table = Table(spark, input_dir, MATRIX_TABLE)
    if not is_up_to_date(
        stored_table, input_dir, [APPLICATION, *get_required_sources(blocks)]
    ):
        feature_dfs = load_feature_tables(spark, input_dir, *blocks)
        return assemble_matrix(
            read_source(spark, input_dir, APPLICATION), feature_dfs.values(), extra
        )
    if not extra:
        return stored_table.read()
    application = read_source(spark, input_dir, APPLICATION)
    return left_join_all(
        stored_table.read(),
        [APPLICATION.conform(application, CLIENT_ID, *extra)],
        CLIENT_ID,
    )
