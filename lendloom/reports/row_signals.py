"""Row-level feature inputs, for tracing an unexpected feature value back to its source rows.

Each report applies the same expression that a feature builder aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import bureau, installments, pos_cash, previous_applications
from lendloom.functions.flags import null_safe_not_equal, flag, is_recent, is_underpaid
from lendloom.functions.numeric import clip_lower, divide_or_null
from lendloom.operators.columns import select_existing
from lendloom.sources.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    PLACEHOLDER,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    Source,
)
from lendloom.sources.tables import read_source, read_sources


def _rows(
    spark: SparkSession, input_dir: str, source: Source, **signals: Column
) -> DataFrame:
    return source.conform(read_source(spark, input_dir, source)).withColumns(signals)


def application_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return previous applications with the schema columns that are present in the input."""
    source_df = read_source(spark, input_dir, PREVIOUS_APPLICATION)
    selected_df = select_existing(source_df, PREVIOUS_APPLICATION.columns)
    return PREVIOUS_APPLICATION.conform(selected_df, *selected_df.columns)


def validated_installments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return installments conformed to the schema, or raise an error listing missing columns."""
    return _rows(spark, input_dir, INSTALLMENTS_PAYMENTS)


def recent_active_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return active bureau credits from the last year, excluding the placeholder credit type."""
    df = BUREAU.conform(
        read_source(spark, input_dir, BUREAU), *BUREAU.required, "credit_type"
    )
    return df.where(
        bureau.is_active()
        & is_recent("days_credit", bureau.RECENT_CREDIT_DAYS)
        & null_safe_not_equal("credit_type", PLACEHOLDER)
    )


def credit_status_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each bureau credit as active or closed; any other status string sets neither flag."""
    active = flag(bureau.is_active())
    closed = flag(bureau.is_closed())
    return _rows(spark, input_dir, BUREAU, is_active=active, is_closed=closed)


def zero_filled_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bureau credits with missing amounts filled with 0."""
    amount_columns = [name for name in BUREAU.required if name.startswith("amt_")]
    return _rows(spark, input_dir, BUREAU).fillna(0, amount_columns)


def monthly_delay_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each monthly bureau status as a delinquency level, where applicable."""
    return _rows(spark, input_dir, BUREAU_BALANCE, delay_level=bureau.delay_level())


def weighted_loan_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bureau loan's ratio of past-due months, its weight, and their product."""
    loans_df = bureau.build_loan_features(read_source(spark, input_dir, BUREAU_BALANCE))
    renames = {
        "bureau_balance_dpd_ratio": "dpd_ratio",
        "bureau_balance_month_span": "weight",
    }
    return (
        loans_df.withColumnsRenamed(renames)
        .withColumn("weighted_dpd", F.col("dpd_ratio") * F.col("weight"))
        .drop(*(name for name in loans_df.columns if name != LOAN_ID))
    )


def recent_delay_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each client's credits that have been late and were reported in the last three months."""
    tables = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
    loan_features_df = bureau.build_loan_features(tables[BUREAU_BALANCE])
    recency_column = "bureau_balance_most_recent_month"
    return bureau.join_credit_history(tables[BUREAU], loan_features_df).select(
        CLIENT_ID,
        LOAN_ID,
        recency_column,
        "bureau_balance_dpd_max",
        flag(bureau.is_recent_and_late(recency_column)).alias("is_recent_and_late"),
    )


def granted_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the granted-to-requested ratio to each previous application; 0 if unknown."""
    ratio = previous_applications.granted_to_requested_ratio()
    return _rows(spark, input_dir, PREVIOUS_APPLICATION, granted_share=ratio)


def granted_surpluses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the granted amount minus the requested amount to each previous application."""
    amount_diff = previous_applications.granted_minus_requested()
    return _rows(spark, input_dir, PREVIOUS_APPLICATION, granted_surplus=amount_diff)


def contract_delay_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each contract month as late, severely late, or late by the lender's default rules."""
    return _rows(
        spark,
        input_dir,
        POS_CASH_BALANCE,
        is_late=flag(pos_cash.is_past_due()),
        is_severely_late=flag(F.col("sk_dpd") > installments.SEVERE_DELAY_DAYS),
        is_late_by_default_rules=flag(F.col("sk_dpd_def") > 0),
    )


def installment_recency_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag installments due in the last year (day -365 excluded) and 90 days (-90 included)."""
    return _rows(
        spark,
        input_dir,
        INSTALLMENTS_PAYMENTS,
        is_recent_1y=flag(is_recent("days_instalment", 365)),
        is_recent_90d=flag(installments.is_due_within(installments.RECENT_DAYS)),
    )


def underpayment_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag payments that are less than the amount due."""
    underpaid = flag(is_underpaid("amt_payment", "amt_instalment"))
    return _rows(spark, input_dir, INSTALLMENTS_PAYMENTS, is_underpaid=underpaid)


def payment_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the paid-to-due ratio; null when nothing was due or the payment is missing."""
    ratio = divide_or_null("amt_payment", "amt_instalment")
    return _rows(spark, input_dir, INSTALLMENTS_PAYMENTS, payment_ratio=ratio)


def days_past_due(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add days past due to each installment: 0 if paid early, null if unpaid."""
    dpd = clip_lower(installments.payment_delay())
    return _rows(spark, input_dir, INSTALLMENTS_PAYMENTS, dpd=dpd)
