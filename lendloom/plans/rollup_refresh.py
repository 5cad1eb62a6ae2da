"""Incremental refresh of the bureau rollup as credits and monthly balances arrive independently."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import bureau
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import merge_aggregates, summarize
from lendloom.operators.joins import lookup_join, filter_by_keys
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize, output_folder
from lendloom.session import run_concurrently
from lendloom.sources.schemas import BUREAU, BUREAU_BALANCE, CLIENT_ID, LOAN_ID, Source
from lendloom.sources.store import (
    KeyedTable,
    Table,
    cluster_by_keys,
    bloom_filter_options,
)
from lendloom.sources.tables import read_sources

log = logging.getLogger(__name__)

# Start dates of the second and third deliveries.
DELIVERY_STARTS = ("2025-01-01", "2025-10-01")

Difference = Callable[[DataFrame, DataFrame], DataFrame]


class IncrementalRollup:
    """Maintains the rollup and the state needed to update only the clients a delivery affects.

    Monthly history is stored as partial aggregates per loan and delivery, so an unchanged delivery
    is counted but not re-aggregated. State tables are clustered by loan ID for data skipping.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.credits = Table(spark, folder, "bureau_rollup_refresh_credits")
        self.loan_totals = Table(spark, folder, "bureau_rollup_refresh_loans")
        self.features = KeyedTable(spark, folder, "bureau_rollup_refresh", CLIENT_ID)

    def consumed(self) -> dict[str, dict]:
        """Return each applied delivery's ``start``, ``rows`` per source and ``latest`` arrival."""
        return self.features.notes().get("deliveries", {})

    def apply(
        self,
        delivery: int,
        credits: DataFrame,
        balances: DataFrame,
        start: str | None = None,
    ) -> None:
        """Apply a numbered delivery, given all rows received for it so far.

        Only the delta against the stored state is appended, so a delivery can be reapplied after
        an interruption or when late rows arrive. Deliveries must be append-only.
        """
        metadata = self.features.notes()
        applied_deliveries = self.consumed()
        row_counts, watermark = _row_counts_and_watermark(credits, balances)
        previous_counts = applied_deliveries.get(str(delivery), {}).get("rows")
        if row_counts == previous_counts:
            log.info("Delivery %d has already been applied", delivery)
            return
        if previous_counts and any(
            new < old for new, old in zip(row_counts, previous_counts)
        ):
            raise ValueError(
                f"Delivery {delivery} has lost rows that were already applied"
            )

        step = metadata.get("step", 0) + 1
        label = f"delivery{delivery}" + (f".step{step}" if previous_counts else "")
        valid_credits = filter_not_null(
            BUREAU.conform(credits, CLIENT_ID, LOAN_ID, "days_credit"), CLIENT_ID
        )
        totals = merge_aggregates(
            bureau.build_monthly_totals(balances), LOAN_ID, bureau.LOAN_TOTALS
        )
        run_concurrently(
            self.spark,
            lambda: self._add(
                self.credits, valid_credits, DataFrame.exceptAll, delivery, step
            ),
            lambda: self._add(
                self.loan_totals, totals, _compute_deltas, delivery, step
            ),
        )
        applied_deliveries[str(delivery)] = {
            "start": start,
            "rows": row_counts,
            "latest": watermark,
        }
        features = self._roll_up(self._credits_of_touched_clients(step))
        self.features.upsert(
            features, label, notes={"step": step, "deliveries": applied_deliveries}
        )

    def require_same_cuts(self, boundaries: Sequence[str | None]) -> None:
        """Raise if the boundaries would reassign already applied rows to another delivery."""
        for delivery_id, metadata in self.consumed().items():
            start, end, *_ = [*boundaries[int(delivery_id) - 1 :], None, None]
            if start != metadata["start"] or end and end <= (metadata["latest"] or ""):
                raise ValueError(
                    f"The starts would move rows of the finished delivery {delivery_id}"
                )

    def _add(
        self,
        state: Table,
        rows: DataFrame,
        compute_delta: Difference,
        delivery: int,
        step: int,
    ) -> None:
        """Append a delivery's delta to a state table, tagged with the in-progress step."""
        label = f"delivery{delivery}"
        if state.has(label):
            stored = (
                state.read().where(F.col("delivery") == delivery).select(*rows.columns)
            )
            rows = materialize(compute_delta(rows, stored))
            label = f"{label}.{len(state.commits())}"
            if rows.isEmpty():
                return
        tagged_df = rows.withColumns({"delivery": F.lit(delivery), "step": F.lit(step)})
        state.append(
            cluster_by_keys(tagged_df, LOAN_ID),
            label,
            **bloom_filter_options(CLIENT_ID),
        )

    def _credits_of_touched_clients(self, step: int) -> DataFrame:
        credits = self.credits.read()
        is_new = F.col("step") == step
        updated_credits = filter_by_keys(
            credits, self.loan_totals.read().where(is_new), LOAN_ID
        )
        affected_credits = credits.where(is_new).unionByName(updated_credits)
        return materialize(filter_by_keys(credits, affected_credits, CLIENT_ID))

    def _roll_up(self, credits: DataFrame) -> DataFrame:
        partial_totals = filter_by_keys(self.loan_totals.read(), credits, LOAN_ID)
        partial_totals = partial_totals.withColumnRenamed("delivery", "loan_delivery")
        totals = merge_aggregates(
            partial_totals, LOAN_ID, {**bureau.LOAN_TOTALS, "loan_delivery": "max"}
        )
        loans = lookup_join(credits, bureau.with_loan_features(totals), LOAN_ID)
        return summarize(
            loans.withColumnRenamed("days_credit", bureau.CREDIT_RECENCY),
            CLIENT_ID,
            **bureau.rollup_aggregates(),
            last_delivery=F.max(F.greatest("delivery", "loan_delivery")),
        )


def _row_counts_and_watermark(
    credits: DataFrame, balances: DataFrame
) -> tuple[list[int], str | None]:
    """Return the row count of each input and the latest ``received_at`` across both."""
    tagged_dfs = [
        df.select("received_at", F.lit(source_index).alias("side"))
        for source_index, df in enumerate([credits, balances])
    ]
    count_exprs = (F.count_if(F.col("side") == source_index) for source_index in (0, 1))
    *row_counts, watermark = (
        union_by_name(tagged_dfs).agg(*count_exprs, F.max("received_at")).first()
    )
    return row_counts, watermark and watermark.isoformat()


def _compute_deltas(totals: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the per-loan partial aggregates that yield ``totals`` when merged with ``stored``."""
    previous_totals = merge_aggregates(stored, LOAN_ID, bureau.LOAN_TOTALS)
    sum_columns = [
        name for name, agg_func in bureau.LOAN_TOTALS.items() if agg_func == "sum"
    ]
    previous_sums = previous_totals.select(
        LOAN_ID, *(F.col(name).alias(f"earlier_{name}") for name in sum_columns)
    )
    changed_totals = totals.exceptAll(previous_totals).join(
        previous_sums, LOAN_ID, "left"
    )
    deltas = {
        name: F.col(name) - F.zeroifnull(f"earlier_{name}") for name in sum_columns
    }
    return changed_totals.withColumns(deltas).select(*totals.columns)


def _received_between(
    source: Source, df: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Return rows received in ``[start, end)``. Null timestamps belong to the first delivery."""
    delivery_df = source.conform(df, *source.required, "received_at")
    received_at = F.col("received_at")
    if start:
        delivery_df = delivery_df.where(
            received_at >= F.lit(start).cast("timestamp_ntz")
        )
    if end:
        delivery_df = delivery_df.where(
            received_at.isNull() | (received_at < F.lit(end).cast("timestamp_ntz"))
        )
    return delivery_df


def bureau_rollup_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_starts: Sequence[str] = DELIVERY_STARTS,
) -> DataFrame:
    """Incrementally refresh the stored bureau rollup, skipping fully applied deliveries.

    ``delivery_starts`` splits the two sources into deliveries 1, 2, ... by arrival time. Later runs
    pick up new rows in any delivery. New boundaries may be added after the last applied row; any
    other change to the boundaries is an error.
    """
    boundaries = [
        None,
        *sorted({datetime.fromisoformat(day).isoformat() for day in delivery_starts}),
    ]
    sources = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
    rollup = IncrementalRollup(spark, output_folder(spark, output_dir))
    rollup.require_same_cuts(boundaries)
    for delivery, (start, end) in enumerate(pairwise([*boundaries, None]), start=1):
        rollup.apply(
            delivery,
            _received_between(BUREAU, sources[BUREAU], start, end),
            _received_between(BUREAU_BALANCE, sources[BUREAU_BALANCE], start, end),
            start,
        )
    return rollup.features.read()
