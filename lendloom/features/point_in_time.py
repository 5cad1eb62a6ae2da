"""Point-in-time feature matrix, using only events that had occurred and arrived by decision time.

Filtering on arrival time requires a join to the client's application. The three large tables are
pre-aggregated by key and arrival time, so only their partial aggregates are joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.features import bureau, installments, pos_cash
from lendloom.features.matrix import assemble_matrix
from lendloom.features.previous_applications import build_previous_application_features
from lendloom.operators.grouping import merge_aggregates, summarize, summarize_or_zero
from lendloom.operators.joins import lookup_join
from lendloom.operators.running import totals_as_of
from lendloom.scratch import materialize
from lendloom.session import run_concurrently
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    Source,
    Tables,
)

ARRIVAL_TIME_COLUMN = "received_at"

# Event-time offset column for each history table.
EVENT_OFFSETS = {
    BUREAU: "days_credit",
    BUREAU_BALANCE: "months_balance",
    PREVIOUS_APPLICATION: "days_decision",
    POS_CASH_BALANCE: "months_balance",
    INSTALLMENTS_PAYMENTS: "days_instalment",
}


def _filter_by_event_time(tables: Tables, source: Source) -> DataFrame:
    df = source.conform(tables[source], *source.required, ARRIVAL_TIME_COLUMN)
    return df.where(F.col(EVENT_OFFSETS[source]) <= 0)


def _filter_by_arrival_time(tables: Tables, source: Source, df: DataFrame) -> DataFrame:
    decisions = APPLICATION.conform(tables[APPLICATION], CLIENT_ID, "decided_at")
    client_ids = source.conform(tables[source], CLIENT_ID)
    joined = lookup_join(df, decisions, CLIENT_ID, "inner", keys_from=client_ids)
    return joined.where(f"{ARRIVAL_TIME_COLUMN} <= decided_at")


def _build_bureau_rollup(tables: Tables, available_credits: DataFrame) -> DataFrame:
    """Build the bureau rollup, evaluating joint loans as of each borrower's own decision time."""
    credits = available_credits.select(
        CLIENT_ID,
        LOAN_ID,
        "decided_at",
        F.col("days_credit").alias(bureau.CREDIT_RECENCY),
    )
    monthly_totals = bureau.build_monthly_totals(
        _filter_by_event_time(tables, BUREAU_BALANCE), keep=[ARRIVAL_TIME_COLUMN]
    )
    totals = totals_as_of(
        credits,
        monthly_totals,
        LOAN_ID,
        "decided_at",
        ARRIVAL_TIME_COLUMN,
        bureau.LOAN_TOTALS,
    )
    return summarize(
        bureau.with_loan_features(totals), CLIENT_ID, **bureau.rollup_aggregates()
    )


def _build_pos_cash_features(tables: Tables) -> DataFrame:
    records = pos_cash.build_record_totals(
        _filter_by_event_time(tables, POS_CASH_BALANCE), keep=[ARRIVAL_TIME_COLUMN]
    )
    totals = merge_aggregates(
        records, [CLIENT_ID, ARRIVAL_TIME_COLUMN], pos_cash.RECORD_TOTALS
    )
    available_totals = _filter_by_arrival_time(tables, POS_CASH_BALANCE, totals)
    return summarize_or_zero(
        available_totals, CLIENT_ID, **pos_cash.pos_cash_aggregates()
    )


def _build_installments_features(tables: Tables) -> DataFrame:
    """Build installment features, treating installments paid after the application as unpaid."""
    paid_after_application = F.col("days_entry_payment") > 0
    masked_columns = {
        name: F.when(paid_after_application, None).otherwise(F.col(name))
        for name in ("days_entry_payment", "amt_payment")
    }
    due_installments = _filter_by_event_time(tables, INSTALLMENTS_PAYMENTS).withColumns(
        masked_columns
    )
    payments = installments.build_payment_totals(
        due_installments, keep=[ARRIVAL_TIME_COLUMN]
    ).withColumn("recent", installments.is_due_within(installments.RECENT_DAYS))
    totals = merge_aggregates(
        payments,
        [CLIENT_ID, ARRIVAL_TIME_COLUMN, "recent"],
        installments.INSTALMENT_TOTALS,
    )
    available_totals = _filter_by_arrival_time(tables, INSTALLMENTS_PAYMENTS, totals)
    return summarize_or_zero(
        available_totals, CLIENT_ID, **installments.installment_aggregates(merged=True)
    )


def _build_bureau_tables(tables: Tables) -> list[DataFrame]:
    """Build both bureau tables, materializing the credits that they and the as-of join reuse."""
    available_credits = materialize(
        _filter_by_arrival_time(tables, BUREAU, _filter_by_event_time(tables, BUREAU))
    )
    return [
        bureau.build_bureau_features(available_credits),
        _build_bureau_rollup(tables, available_credits),
    ]


def _build_previous_application_features(tables: Tables) -> DataFrame:
    available_applications = _filter_by_arrival_time(
        tables,
        PREVIOUS_APPLICATION,
        _filter_by_event_time(tables, PREVIOUS_APPLICATION),
    )
    return build_previous_application_features(available_applications)


def build_point_in_time_matrix(tables: Tables, extra: Sequence[str] = ()) -> DataFrame:
    """Build the feature matrix without data leakage, including ``extra`` application columns.

    History rows with no event-time offset or no decision time are excluded.
    """
    bureau_dfs, *other_dfs = run_concurrently(
        tables[APPLICATION].sparkSession,
        lambda: _build_bureau_tables(tables),
        lambda: _build_previous_application_features(tables),
        lambda: _build_pos_cash_features(tables),
        lambda: _build_installments_features(tables),
    )
    return assemble_matrix(tables[APPLICATION], [*bureau_dfs, *other_dfs], extra)
