"""Candidate features in addition to the 70 in the client matrix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features import bureau, pos_cash
from lendloom.features.installments import LOOKBACK_DAYS, build_lookback_features
from lendloom.functions.aggregates import any_flag, build_aggregates
from lendloom.operators.columns import conform, filter_not_null
from lendloom.operators.grouping import summarize, summarize_or_zero
from lendloom.operators.joins import left_join_all, lookup_join
from lendloom.operators.reshape import union_by_name
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    CLIENT_CONTRACT_KEY,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendloom.sources.tables import read_source, read_sources


def installments_lookback_windows(
    spark: SparkSession, input_dir: str, periods: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compute repayment features per client over several lookback windows, given in days."""
    return build_lookback_features(
        read_source(spark, input_dir, INSTALLMENTS_PAYMENTS), periods
    )


def bureau_stats_by_status(
    spark: SparkSession,
    input_dir: str,
    spec: Mapping[str, Sequence[str]] = bureau.CREDIT_STATISTICS,
) -> DataFrame:
    """Compute the aggregates in ``spec`` per client, separately for active and closed credits."""
    column_types = {
        CLIENT_ID: "bigint",
        **dict.fromkeys(spec, "double"),
        "credit_active": "string",
    }
    credits = conform(read_source(spark, input_dir, BUREAU), column_types, BUREAU.name)
    return summarize(
        filter_not_null(credits, CLIENT_ID),
        CLIENT_ID,
        **build_aggregates(spec, where=bureau.is_active(), prefix="active_"),
        **build_aggregates(spec, where=bureau.is_closed(), prefix="closed_"),
    )


def recency_features_as_documented(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute two recency features over their existing windows and those their names imply.

    ``pos_recent_1y_dpd_ratio`` looks back 365 months and ``has_recent_dpd`` three days. Their
    counterparts here look back twelve and three months.
    """
    tables = read_sources(
        spark, input_dir, APPLICATION, BUREAU, BUREAU_BALANCE, POS_CASH_BALANCE
    )
    pos_recency = summarize_or_zero(
        pos_cash.build_record_totals(tables[POS_CASH_BALANCE]),
        CLIENT_ID,
        pos_recent_1y_dpd_ratio=pos_cash.pos_cash_aggregates()[
            "pos_recent_1y_dpd_ratio"
        ],
        pos_recent_12m_dpd_ratio=F.try_divide(
            F.count_if(pos_cash.is_recently_past_due(12)), F.sum("months")
        ),
    )
    loan_features = bureau.build_loan_features(tables[BUREAU_BALANCE])
    bureau_recency = summarize(
        bureau.join_credit_history(tables[BUREAU], loan_features),
        CLIENT_ID,
        has_recent_dpd=bureau.rollup_aggregates()["has_recent_dpd"],
        has_recent_dpd_3m=any_flag(
            bureau.is_recent_and_late("bureau_balance_most_recent_month")
        ),
    )
    return left_join_all(
        APPLICATION.conform(tables[APPLICATION], CLIENT_ID),
        [pos_recency, bureau_recency],
        CLIENT_ID,
    )


def credit_context(previous_application: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate the client's bureau credits as of each previous application's decision day.

    To avoid a many-to-many join, applications and credits are unioned and aggregated to one row
    per client and day. This bounds each window partition by the number of days, even with skew.
    """
    day_column = "days_decision"
    applications = filter_not_null(
        PREVIOUS_APPLICATION.conform(
            previous_application, *CLIENT_CONTRACT_KEY, day_column
        ),
        *CLIENT_CONTRACT_KEY,
        day_column,
    )
    originations = BUREAU.conform(credits, CLIENT_ID, "days_credit", "amt_credit_sum")
    originations = filter_not_null(originations, CLIENT_ID, "days_credit").withColumn(
        day_column, F.col("days_credit")
    )
    daily_totals = summarize(
        union_by_name([originations, applications.select(CLIENT_ID, day_column)]),
        [CLIENT_ID, day_column],
        opened=F.count("days_credit"),
        opened_on=F.max("days_credit"),
        lent=F.sum("amt_credit_sum"),
    )
    client_window = Window.partitionBy(CLIENT_ID).orderBy(day_column)
    running_window = client_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged_1y_window = client_window.rangeBetween(
        Window.unboundedPreceding, -bureau.RECENT_CREDIT_DAYS
    )
    credit_count = F.sum("opened")
    metrics = {
        "prior_credit_count": credit_count.over(running_window),
        "prior_1y_credit_count": credit_count.over(running_window)
        - F.zeroifnull(credit_count.over(lagged_1y_window)),
        "prior_credit_sum": F.zeroifnull(F.sum("lent").over(running_window)),
        "days_since_last_credit": F.col(day_column)
        - F.max("opened_on").over(running_window),
    }
    decisions = summarize(
        applications, CLIENT_CONTRACT_KEY, days_decision=F.max(day_column)
    )
    daily_metrics = daily_totals.withColumns(metrics).select(
        CLIENT_ID, day_column, *metrics
    )
    return lookup_join(decisions, daily_metrics, [CLIENT_ID, day_column]).select(
        *decisions.columns, *metrics
    )


def bureau_context_at_decision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute bureau credit features for each previous application as of its decision day."""
    tables = read_sources(spark, input_dir, PREVIOUS_APPLICATION, BUREAU)
    return credit_context(tables[PREVIOUS_APPLICATION], tables[BUREAU])
