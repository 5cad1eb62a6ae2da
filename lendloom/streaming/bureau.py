"""Streaming jobs for the credit reports and monthly loan statuses sent by the bureau."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize
from lendloom.session import run_concurrently
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    LOAN_ID,
)
from lendloom.sources.store import KeyedTable, Table, cluster_by_keys
from lendloom.streaming.runner import DEFAULT_BATCH_COUNT, StreamJob

# Ordering columns for a loan's records; the record that sorts last is the latest.
RECORD_ORDER = ("months_balance", "received_at", "status")

DECISION_COLUMNS = (CLIENT_ID, "decided_at")
REPORT_COLUMNS = (LOAN_ID, "credit_active", "amt_credit_sum_debt", "received_at")


def get_latest_loan_status(records: DataFrame) -> DataFrame:
    """Return the latest record and the number of distinct reported months for each loan.

    The state per loan is that record and the set of its months. The set grows with the number of
    calendar months, not the row count, and is deduplicated before the shuffle.
    """
    latest = F.max(F.struct(*RECORD_ORDER))
    return summarize(
        filter_not_null(records, LOAN_ID, "months_balance"),
        LOAN_ID,
        months_balance=latest["months_balance"],
        status=latest["status"],
        received_at=latest["received_at"],
        reported_months=F.size(F.collect_set(F.col("months_balance") + 0.0)).cast(
            "bigint"
        ),
    )


def stream_latest_loan_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert each bureau loan's latest status, handling late, duplicate and revised records."""
    job = StreamJob(spark, "stream_latest_loan_status", output_dir, batches)
    records = job.read(input_dir, BUREAU_BALANCE, [LOAN_ID, *RECORD_ORDER])
    return job.upsert(get_latest_loan_status(records), LOAN_ID)


def _join_recent_reports(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each decision to the client's reports received in the preceding 24 hours, inclusive.

    The join key is client and calendar day, which spreads a skewed client, such as a pooled
    account, across many tasks.
    """
    day = F.to_date("decided_at")
    decision_days = decisions.withColumn(
        "day", F.explode(F.array(day, F.date_sub(day, 1)))
    )
    return (
        decision_days.join(
            reports.withColumn("day", F.to_date("received_at")), [CLIENT_ID, "day"]
        )
        .where("received_at BETWEEN decided_at - INTERVAL 24 HOURS AND decided_at")
        .select(*DECISION_COLUMNS, *REPORT_COLUMNS)
    )


def match_reports(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join decisions to reports from the preceding 24 hours, with nulls where none match."""
    matched = _join_recent_reports(decisions, reports)
    unmatched = decisions.join(matched, list(DECISION_COLUMNS), "left_anti")
    return union_by_name([matched, unmatched.select(*DECISION_COLUMNS)])


class ArrivalLog(Table):
    """Append-only log of one stream's rows, clustered by day for data skipping."""

    def add(self, rows: DataFrame, label: str) -> None:
        """Append a batch idempotently."""
        self.append(cluster_by_keys(rows, "day", CLIENT_ID), label)

    def on_days(self, days: Iterable[date], *day_offsets: int) -> DataFrame:
        """Read the rows for every date obtained by adding one of ``day_offsets`` to one of ``days``."""
        target_days = {
            day + timedelta(offset) for day in days for offset in day_offsets
        }
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(target_days))
        return self.read().where(f"day IN ({date_literals or 'NULL'})")


def stream_application_bureau_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Join incoming applications to bureau reports from the 24 hours before each decision.

    Both streams are logged by day, and each batch is joined against only the affected days. There
    is therefore no join state to expire, and no match is lost however late either side arrives. A
    decision is written immediately, and its rows are replaced whenever a new report matches it.
    """
    job = StreamJob(spark, "stream_application_bureau_match", output_dir, batches)
    decision_log = ArrivalLog(spark, job.folder, f"{job.name}_decisions")
    report_log = ArrivalLog(spark, job.folder, f"{job.name}_reports")
    match_table = KeyedTable(spark, job.folder, job.name, DECISION_COLUMNS)

    def upsert_matches(batch: DataFrame, label: str) -> None:
        decisions = filter_not_null(batch, "decided_at").select(
            *DECISION_COLUMNS, "day"
        )
        reports = filter_not_null(batch, "received_at").select(
            CLIENT_ID, *REPORT_COLUMNS, "day"
        )
        days, _, _ = run_concurrently(
            spark,
            lambda: [row.day for row in batch.select("day").distinct().collect()],
            lambda: decision_log.add(decisions, label),
            lambda: report_log.add(reports, label),
        )
        candidates = decision_log.on_days(days, 0, 1)
        changed_keys = union_by_name(
            [decisions, _join_recent_reports(candidates, reports)]
        ).select(*DECISION_COLUMNS)
        affected_decisions = materialize(
            candidates.join(changed_keys, list(DECISION_COLUMNS), "left_semi")
        )
        match_table.upsert(
            match_reports(affected_decisions, report_log.on_days(days, -1, 0, 1)), label
        )

    streams = run_concurrently(
        spark,
        lambda: job.read(input_dir, APPLICATION, DECISION_COLUMNS),
        lambda: job.read(input_dir, BUREAU, [CLIENT_ID, *REPORT_COLUMNS]),
    )
    events = union_by_name(streams).withColumn(
        "day", F.to_date(F.coalesce("decided_at", "received_at"))
    )
    job.for_each_batch(filter_not_null(events, CLIENT_ID, "day"), upsert_matches)
    return job.result(match_table, events, lambda empty_df: empty_df.drop("day"))
