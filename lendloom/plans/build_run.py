"""Resumable job that writes every feature table and a manifest of its outputs."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import bureau, catalog
from lendloom.features.loading import MATRIX_TABLE, get_provenance
from lendloom.features.matrix import assemble_matrix
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import output_folder
from lendloom.session import map_concurrently, run_concurrently
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    CLIENT_ID,
    LOAN_ID,
    SOURCES,
    Tables,
    require_sources,
)
from lendloom.sources.store import Table
from lendloom.sources.tables import read_sources

log = logging.getLogger(__name__)

MANIFEST_TABLE = "manifest"


class BuildRun:
    """Writes tables under a run ID, reusing those the run has already committed."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str, notes: dict):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id
        self.notes = notes
        self.stored: dict[str, DataFrame] = {}

    def store(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and writing it unless this run already committed it."""
        table = Table(self.spark, self.folder, name)
        commits = table.commits()
        if commits and commits[-1].label == self.run_id and table.notes() == self.notes:
            log.info("Keeping %s, which run %s has already stored", name, self.run_id)
            self.stored[name] = table.read()
        else:
            self.stored[name] = table.replace(build_table(), self.run_id, self.notes)
        return self.stored[name]


def describe_table(name: str, table: DataFrame) -> DataFrame:
    """Return a table's manifest entry with its row, column, distinct key and null cell counts."""
    key = CLIENT_ID if CLIENT_ID in table.columns else LOAN_ID
    nulls_per_row = F.expr(
        " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
    )
    return summarize(
        table,
        [],
        table_name=F.lit(name),
        row_count=F.count("*"),
        column_count=F.lit(len(table.columns)),
        key_count=F.count_distinct(key),
        null_cells=F.zeroifnull(F.sum(nulls_per_row)),
    )


def _store_tables(run: BuildRun, sources: Tables) -> None:
    """Write all eight tables, reusing upstream outputs so each history is aggregated only once."""
    base_tables = [
        table for table in catalog.FEATURE_TABLES if table is not catalog.BUREAU_ROLLUP
    ]
    map_concurrently(
        run.spark,
        lambda table: run.store(table.name, lambda: table.build(sources)),
        base_tables,
    )
    credits = sources[BUREAU]
    loan_features = run.stored[catalog.LOAN_FEATURES.name]

    def store_loan_level() -> None:
        client_features = run.stored[catalog.BUREAU_FEATURES.name]
        run.store(
            bureau.LOAN_LEVEL.name,
            lambda: bureau.build_loan_level(credits, loan_features, client_features),
        )

    def store_rollup_and_matrix() -> None:
        run.store(
            catalog.BUREAU_ROLLUP.name,
            lambda: bureau.aggregate_loans_by_client(credits, loan_features),
        )
        feature_dfs = [
            run.stored[table.name] for table in catalog.CLIENT_FEATURE_TABLES
        ]
        run.store(
            MATRIX_TABLE, lambda: assemble_matrix(sources[APPLICATION], feature_dfs)
        )

    run_concurrently(run.spark, store_loan_level, store_rollup_and_matrix)


def feature_build_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate all six sources, write all eight feature tables, and return the run's manifest.

    Rerunning with the same source files and ``run_id`` skips tables that are already committed.
    Changed source files or a different ``run_id`` start a new run.
    """
    notes = get_provenance(spark, input_dir, SOURCES)
    sources = require_sources(read_sources(spark, input_dir))
    run_id = run_id or hashlib.sha256(repr(notes).encode()).hexdigest()[:16]
    run = BuildRun(spark, output_folder(spark, output_dir), run_id, notes)
    _store_tables(run, sources)
    tables = sorted(run.stored.items())
    return run.store(
        MANIFEST_TABLE,
        lambda: union_by_name(describe_table(*table) for table in tables),
    )
