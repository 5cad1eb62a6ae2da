"""Standalone summaries of each client's history that avoid building a full feature table.

Each report reads only the columns it needs. Unlike in the feature tables, missing values stay null
unless documented otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features import (
    bureau,
    catalog,
    installments,
    pos_cash,
    previous_applications,
)
from lendloom.features.loading import load_feature_tables
from lendloom.functions.aggregates import (
    any_flag,
    fraction_where,
    span,
    build_aggregates,
    trend_slope,
    weighted_mean,
)
from lendloom.functions.numeric import divide_or_zero
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import left_join_all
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
)
from lendloom.sources.tables import read_source, read_sources


def _aggregate_per_client(
    spark: SparkSession, input_dir: str, source: Source, **measures: Column
) -> DataFrame:
    df = source.conform(read_source(spark, input_dir, source))
    return summarize(filter_not_null(df, CLIENT_ID), CLIENT_ID, **measures)


def bureau_client_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct clients with at least one external credit."""
    credits = BUREAU.conform(read_source(spark, input_dir, BUREAU), CLIENT_ID)
    return summarize(credits, [], client_count=F.count_distinct(CLIENT_ID))


def distinct_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct external loans per client."""
    return _aggregate_per_client(
        spark, input_dir, BUREAU, loan_count=F.count_distinct(LOAN_ID)
    )


def credit_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each client's external credit and outstanding debt; null if never reported."""
    credit_total = F.sum("amt_credit_sum")
    debt_total = F.sum("amt_credit_sum_debt")
    return _aggregate_per_client(
        spark, input_dir, BUREAU, credit_total=credit_total, debt_total=debt_total
    )


def debt_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's external debt-to-credit ratio; 0 if undefined."""
    ratio = divide_or_zero(F.sum("amt_credit_sum_debt"), F.sum("amt_credit_sum"))
    return _aggregate_per_client(spark, input_dir, BUREAU, debt_ratio=ratio)


def credit_opening_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the opening days of each client's earliest and latest external credits."""
    first_opened = F.min("days_credit")
    last_opened = F.max("days_credit")
    return _aggregate_per_client(
        spark, input_dir, BUREAU, first_opened=first_opened, last_opened=last_opened
    )


def overdue_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraction of each client's external credits known to have been overdue."""
    was_overdue = F.col("amt_credit_max_overdue") > 0
    return _aggregate_per_client(
        spark, input_dir, BUREAU, overdue_rate=fraction_where(was_overdue)
    )


def active_credit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each client's active external credits, keeping clients with no active credit."""

    def null_unless_active(column: str) -> Column:
        return F.when(bureau.is_active(), F.col(column))

    return _aggregate_per_client(
        spark,
        input_dir,
        BUREAU,
        active_loan_count=F.count_distinct(null_unless_active(LOAN_ID)),
        active_debt=F.sum(null_unless_active("amt_credit_sum_debt")),
        active_credit_mean=F.avg(null_unless_active("amt_credit_sum")),
        active_overdue_max=F.max(null_unless_active("amt_credit_max_overdue")),
    )


def credit_statistics(
    spark: SparkSession,
    input_dir: str,
    spec: Mapping[str, Sequence[str]] = bureau.CREDIT_STATISTICS,
) -> DataFrame:
    """Compute the aggregates in ``spec`` over each client's external credits, regardless of status."""
    return _aggregate_per_client(spark, input_dir, BUREAU, **build_aggregates(spec))


def span_weighted_delay_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the delinquency ratios of each client's external loans, weighted by history length."""
    tables = read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE)
    loans = bureau.join_credit_history(
        tables[BUREAU], catalog.LOAN_FEATURES.build(tables)
    )
    weighted_ratio = weighted_mean(
        "bureau_balance_dpd_ratio", "bureau_balance_month_span"
    )
    return summarize(loans, CLIENT_ID, weighted_dpd_ratio=weighted_ratio)


def combined_bureau_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join both bureau feature tables for every client with a bureau record."""
    feature_tables = load_feature_tables(
        spark, input_dir, catalog.BUREAU_FEATURES, catalog.BUREAU_ROLLUP
    )
    base_table, *other_tables = feature_tables.values()
    return left_join_all(base_table, other_tables, CLIENT_ID)


def application_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each client's approved and refused previous applications."""
    return _aggregate_per_client(
        spark,
        input_dir,
        PREVIOUS_APPLICATION,
        approved_count=F.count_if(previous_applications.is_approved()),
        refused_count=F.count_if(previous_applications.is_refused()),
    )


def refusal_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the clients who have ever been refused."""
    was_refused = any_flag(previous_applications.is_refused())
    return _aggregate_per_client(
        spark, input_dir, PREVIOUS_APPLICATION, was_refused=was_refused
    )


def mean_application_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the amounts and terms of each client's previous applications."""
    term_columns = ("amt_application", "amt_credit", "amt_annuity", "cnt_payment")
    means = build_aggregates(dict.fromkeys(term_columns, ["mean"]))
    return _aggregate_per_client(spark, input_dir, PREVIOUS_APPLICATION, **means)


def contract_month_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each client's contract records, in total and with a non-null month."""
    row_count = F.count("*")
    dated_count = F.count("months_balance")
    return _aggregate_per_client(
        spark, input_dir, POS_CASH_BALANCE, row_count=row_count, dated_count=dated_count
    )


def contract_history_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of months between each client's earliest and latest contract records."""
    return _aggregate_per_client(
        spark, input_dir, POS_CASH_BALANCE, month_span=span("months_balance")
    )


def recent_late_months(
    spark: SparkSession, input_dir: str, months: int = 12
) -> DataFrame:
    """Count each client's past-due contract months within a lookback window."""
    late_count = F.count_if(pos_cash.is_recently_past_due(months))
    return _aggregate_per_client(
        spark, input_dir, POS_CASH_BALANCE, recent_late_count=late_count
    )


def recent_payment_discipline(
    spark: SparkSession, input_dir: str, days: int = installments.RECENT_DAYS
) -> DataFrame:
    """Compute each applicant's recent payment delay metrics, defaulting to 0 if nothing was due.

    Only recent instalments are aggregated; a left join keeps the applicants who have none.
    """
    tables = read_sources(spark, input_dir, APPLICATION, INSTALLMENTS_PAYMENTS)
    payments = installments.build_payment_totals(tables[INSTALLMENTS_PAYMENTS])
    recent_metrics = summarize(
        payments.where(installments.is_due_within(days)),
        CLIENT_ID,
        recent_dpd_mean=F.avg("dpd"),
        recent_late_ratio=fraction_where(F.col("dpd") > 0),
    )
    return left_join_all(
        APPLICATION.conform(tables[APPLICATION], CLIENT_ID), [recent_metrics], CLIENT_ID
    ).fillna(0)


def delay_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's slope of days past due against due day; positive means worsening."""
    payments = installments.build_payment_totals(
        read_source(spark, input_dir, INSTALLMENTS_PAYMENTS)
    )
    return summarize(
        payments, CLIENT_ID, dpd_trend=trend_slope("dpd", "days_instalment")
    )
