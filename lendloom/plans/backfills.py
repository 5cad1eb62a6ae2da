"""Jobs that backfill point-in-time feature snapshots for back-testing models."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.snapshots import (
    CUTOFF_DAY,
    CUTOFF_MONTH,
    build_installment_snapshots,
    build_rollup_snapshots,
)
from lendloom.scratch import output_folder
from lendloom.sources.schemas import BUREAU, BUREAU_BALANCE, INSTALLMENTS_PAYMENTS
from lendloom.sources.store import SnapshotTable
from lendloom.sources.tables import read_source, read_sources

log = logging.getLogger(__name__)

ROLLUP_CUTOFFS = (0, -6, -12, -24)
MONTHLY_CUTOFFS = tuple(range(0, -360, -30))

# Number of cutoffs per scan of the history. An interrupted job loses at most one batch.
CUTOFFS_PER_PASS = 12


def backfill(
    table: SnapshotTable,
    build_snapshots: Callable[[Sequence[int]], DataFrame],
    cutoffs: Sequence[int],
    rebuild: bool,
    cutoffs_per_pass: int,
) -> DataFrame:
    """Write and return a snapshot per cutoff, reusing existing ones unless ``rebuild`` is set."""
    if not cutoffs:
        raise ValueError("Give at least one cutoff")
    pending_cutoffs = sorted(
        set(cutoffs) if rebuild else set(cutoffs) - table.cutoffs()
    )
    for start in range(0, len(pending_cutoffs), cutoffs_per_pass):
        batch = pending_cutoffs[start : start + cutoffs_per_pass]
        table.replace_snapshots(build_snapshots(batch), batch)
        log.info("Stored snapshots %s of %s", batch, table.path)
    return table.read().where(F.col(table.cutoff_column).isin(*cutoffs))


def bureau_rollup_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[int] = ROLLUP_CUTOFFS,
    rebuild: bool = True,
    cutoffs_per_pass: int = CUTOFFS_PER_PASS,
) -> DataFrame:
    """Write one bureau rollup snapshot per cutoff month, overwriting only those snapshots."""
    sources = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
    folder = output_folder(spark, output_dir)
    return backfill(
        SnapshotTable(spark, folder, "bureau_rollup_backfill", CUTOFF_MONTH),
        lambda months: build_rollup_snapshots(
            sources[BUREAU], sources[BUREAU_BALANCE], months
        ),
        cutoffs,
        rebuild,
        cutoffs_per_pass,
    )


def installments_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[int] = MONTHLY_CUTOFFS,
    rebuild: bool = False,
    cutoffs_per_pass: int = CUTOFFS_PER_PASS,
) -> DataFrame:
    """Write one installment feature snapshot per cutoff day, skipping existing ones by default."""
    installments = read_source(spark, input_dir, INSTALLMENTS_PAYMENTS)
    folder = output_folder(spark, output_dir)
    return backfill(
        SnapshotTable(spark, folder, "installments_backfill", CUTOFF_DAY),
        lambda days: build_installment_snapshots(installments, days),
        cutoffs,
        rebuild,
        cutoffs_per_pass,
    )
