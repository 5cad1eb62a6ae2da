"""Streaming features and delinquency alerts for instalment payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import installments
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize, summarize_or_zero
from lendloom.operators.joins import lookup_join, filter_by_keys
from lendloom.scratch import materialize
from lendloom.sources.schemas import (
    APPLICATION,
    CLIENT_ID,
    CLIENT_CONTRACT_KEY,
    INSTALLMENTS_PAYMENTS,
)
from lendloom.sources.tables import read_source
from lendloom.streaming.runner import DEFAULT_BATCH_COUNT, StreamJob

PAYMENT_COLUMNS = (*INSTALLMENTS_PAYMENTS.required, "received_at")


def stream_installments_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update each client's 10 instalment features, including the trend.

    Reuses the batch feature builder's aggregates, whose state is a few numbers per client.
    """
    job = StreamJob(spark, "stream_installments_features", output_dir, batches)
    payments = job.read(input_dir, INSTALLMENTS_PAYMENTS, PAYMENT_COLUMNS)
    features = summarize_or_zero(
        installments.build_payment_totals(payments, keep=["received_at"]),
        CLIENT_ID,
        row_count=F.count("*"),
        last_received_at=F.max("received_at"),
        **installments.installment_aggregates(),
    )
    return job.upsert(features, CLIENT_ID)


def build_delinquency_alerts(payments: DataFrame) -> DataFrame:
    """Return the first severely late payment and the maximum delay for each contract that has one."""
    delay = installments.payment_delay()
    severely_late = filter_not_null(payments, *CLIENT_CONTRACT_KEY).where(
        delay > installments.SEVERE_DELAY_DAYS
    )
    trigger_payment = F.min(
        F.struct("received_at", "days_instalment", (-delay).alias("earliness"))
    )
    return summarize(
        severely_late,
        CLIENT_CONTRACT_KEY,
        alerted_at=trigger_payment["received_at"],
        trigger_day=trigger_payment["days_instalment"],
        trigger_dpd=-trigger_payment["earliness"],
        worst_dpd=F.max(delay),
    )


def stream_delinquency_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert one alert per contract as payments more than 30 days past due arrive."""
    job = StreamJob(spark, "stream_delinquency_alerts", output_dir, batches)
    application = read_source(spark, input_dir, APPLICATION)
    decisions = APPLICATION.conform(application, CLIENT_ID, "decided_at")

    def add_after_decision_flag(batch: DataFrame) -> DataFrame:
        # Materialize first: evaluating a stateful batch twice would update its state twice.
        alerts = materialize(batch)
        enriched_alerts = lookup_join(
            alerts, filter_by_keys(decisions, alerts, CLIENT_ID), CLIENT_ID
        )
        return enriched_alerts.selectExpr(
            *alerts.columns, "alerted_at > decided_at AS after_decision"
        )

    payments = job.read(input_dir, INSTALLMENTS_PAYMENTS, PAYMENT_COLUMNS)
    return job.upsert(
        build_delinquency_alerts(payments), CLIENT_CONTRACT_KEY, add_after_decision_flag
    )
