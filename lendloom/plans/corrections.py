"""Jobs that apply late, duplicate and out-of-order bureau corrections to credits and features.

After the initial load, each run upserts only the latest correction per credit. Deletes are kept
as tombstones so that a late-arriving older correction can be recognised as stale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.bureau import build_bureau_features
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import last_per_group
from lendloom.operators.joins import left_join_all, filter_by_keys
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize, output_folder
from lendloom.session import run_concurrently
from lendloom.sources.schemas import BUREAU, BUREAU_CORRECTIONS, CLIENT_ID, LOAN_ID
from lendloom.sources.store import (
    KeyedTable,
    CommitMetadata,
    Table,
    cluster_by_keys,
    bloom_filter_options,
)
from lendloom.sources.tables import read_source

CREDIT_COLUMNS = (*BUREAU.required, "credit_type")

# Ordering columns for corrections to the same credit. The highest version takes precedence.
VERSION = ("issued_at", "correction_id")


def _rejection_reason() -> Column:
    is_known_type = F.col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return F.when(F.isnull(LOAN_ID), "missing_credit_id").when(
        ~is_known_type, "unknown_change_type"
    )


def invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the deduplicated invalid corrections with their rejection ``reason``."""
    validated_df = BUREAU_CORRECTIONS.conform(corrections).withColumn(
        "reason", _rejection_reason()
    )
    return filter_not_null(validated_df, "reason").distinct()


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each credit, regardless of arrival order."""
    valid_df = BUREAU_CORRECTIONS.conform(corrections).where(
        _rejection_reason().isNull()
    )
    return last_per_group(valid_df, LOAN_ID, VERSION)


def _is_deletion() -> Column:
    return F.col("change_type") == "delete"


class CreditTable(KeyedTable):
    """Bureau credits keyed by loan ID, each with the version of its last applied correction."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, folder, name, LOAN_ID)

    def replace(
        self, df: DataFrame, label: str = "", notes: CommitMetadata = None
    ) -> DataFrame:
        """Overwrite the table, clustered by loan with a client Bloom filter for data skipping."""
        return super().replace(
            cluster_by_keys(df, LOAN_ID),
            label,
            notes,
            **bloom_filter_options(CLIENT_ID),
        )

    def start_from(self, bureau: DataFrame) -> None:
        """Run the initial load of uncorrected credits."""
        correction_types = BUREAU_CORRECTIONS.types("change_type", *VERSION)
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in correction_types.items()
        }
        self.replace(BUREAU.conform(bureau, *CREDIT_COLUMNS).withColumns(null_columns))

    def pending(self, corrections: DataFrame) -> DataFrame:
        """Return each credit's latest correction if it is newer than the stored version."""
        applied_versions = filter_not_null(
            self.read(with_deletions=True), "correction_id"
        ).select(LOAN_ID, F.struct(*VERSION).alias("applied"))
        return (
            get_latest_corrections(corrections)
            .join(applied_versions, LOAN_ID, "left")
            .where(F.isnull("applied") | (F.struct(*VERSION) > F.col("applied")))
            .drop("applied")
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert pending corrections, writing tombstones for deletes."""
        self.upsert(changes, delete_where=_is_deletion())


def _quarantine(corrections: DataFrame, folder: str) -> None:
    table = KeyedTable(
        corrections.sparkSession, folder, "invalid_corrections", "correction_id"
    )
    table.upsert(invalid_corrections(corrections))


def bureau_corrections_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the stored bureau credits and return the merged credits.

    The first run into an output folder loads ``bureau``; later runs need only new corrections.
    """
    folder = output_folder(spark, output_dir)
    corrections = read_source(spark, input_dir, BUREAU_CORRECTIONS)
    credit_table = CreditTable(spark, folder, "corrected_bureau")

    def merge_corrections() -> None:
        if not credit_table.exists():
            credit_table.start_from(read_source(spark, input_dir, BUREAU))
        credit_table.apply(credit_table.pending(corrections))

    run_concurrently(spark, merge_corrections, lambda: _quarantine(corrections, folder))
    return credit_table.read().select(*CREDIT_COLUMNS, "correction_id")


class CorrectedFeatures:
    """Maintains the bureau features, their source credits and the clients pending a refresh."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.features = KeyedTable(spark, folder, name, CLIENT_ID)
        self.credits = CreditTable(spark, folder, f"{name}_credits")
        self.stale_clients = Table(spark, folder, f"{name}_stale_clients")

    def exists(self) -> bool:
        """Return whether the initial build has completed."""
        return all(
            table.exists()
            for table in (self.features, self.credits, self.stale_clients)
        )

    def start_from(self, bureau: DataFrame) -> None:
        """Run the initial load of uncorrected credits and their features."""
        initial_features = build_bureau_features(bureau).withColumn(
            "refreshed", F.lit(False)
        )
        run_concurrently(
            self.spark,
            lambda: self.features.replace(initial_features),
            lambda: self.credits.start_from(bureau),
            lambda: self.stale_clients.replace(
                initial_features.select(CLIENT_ID).limit(0)
            ),
        )

    def apply(self, corrections: DataFrame) -> None:
        """Apply corrections and recompute affected clients, deleting those with no credits left.

        Clients are marked stale before their credits change and stay stale until their features
        are updated. After an interruption, the next run refreshes them regardless of its input.
        """
        changes = materialize(self.credits.pending(corrections))
        old_credits = filter_by_keys(self.credits.read(), changes, LOAN_ID)
        upserts = changes.where(~_is_deletion())
        affected_ids = union_by_name(
            [old_credits, upserts, self.stale_clients.read()]
        ).select(CLIENT_ID)
        stale_ids = self.stale_clients.replace(
            filter_not_null(affected_ids, CLIENT_ID).distinct()
        )

        self.credits.apply(changes)
        new_features = build_bureau_features(
            filter_by_keys(self.credits.read(), stale_ids, CLIENT_ID)
        )
        self.features.upsert(
            left_join_all(stale_ids, [new_features], CLIENT_ID).withColumn(
                "refreshed", F.lit(True)
            ),
            delete_where=F.isnull("bureau_total_loan_count"),
        )
        self.stale_clients.replace(stale_ids.limit(0))


def bureau_features_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored bureau features, recomputing only clients affected by corrections.

    The first run into an output folder builds the features from ``bureau``. ``refreshed`` flags
    the clients affected by corrections since that initial build.
    """
    folder = output_folder(spark, output_dir)
    corrections = read_source(spark, input_dir, BUREAU_CORRECTIONS)
    state = CorrectedFeatures(spark, folder, "bureau_features_refresh")

    def refresh_features() -> None:
        if not state.exists():
            state.start_from(read_source(spark, input_dir, BUREAU))
        state.apply(corrections)

    run_concurrently(spark, refresh_features, lambda: _quarantine(corrections, folder))
    return state.features.read()
