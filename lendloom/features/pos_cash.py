"""Features from the monthly balance records of point-of-sale and cash contracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import ratio_of_totals
from lendloom.functions.flags import flag, is_recent
from lendloom.functions.numeric import divide_or_zero
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import AggSpec, summarize_or_zero
from lendloom.sources.schemas import CLIENT_ID, POS_CASH_BALANCE

# The established definition of pos_recent_1y_dpd_ratio looks back 365 months, not 12.
RECENT_MONTHS = 365

# Partial aggregates needed for the client features, mapped to their merge functions.
RECORD_TOTALS: AggSpec = {
    "rows": "sum",
    "months": "sum",
    "oldest_month": "min",
    "latest_month": "max",
    "delays": "sum",
    "sk_dpd": "sum",
    "worst_dpd": "max",
    "sk_dpd_def": "max",
    "progress": "sum",
    "late": "sum",
    "late_by_default_rules": "sum",
    "recently_late": "sum",
}


def is_past_due() -> Column:
    """Return whether a monthly record is past due."""
    return F.col("sk_dpd") > 0


def is_recently_past_due(months: float) -> Column:
    """Return whether a monthly record is past due and within the last ``months`` months."""
    return is_past_due() & is_recent("months_balance", months)


def build_record_totals(
    pos_cash_balance: DataFrame,
    recent_months: float = RECENT_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop rows with a null client ID and add per-row ``RECORD_TOTALS`` columns."""
    records = filter_not_null(
        POS_CASH_BALANCE.conform(pos_cash_balance, keep=keep), CLIENT_ID
    )
    month = F.col("months_balance")
    installments_paid = F.expr("cnt_instalment - cnt_instalment_future")
    return records.withColumns(
        {
            "rows": F.lit(1),
            "months": flag(F.isnotnull(month)),
            "oldest_month": month,
            "latest_month": month,
            "delays": flag(F.isnotnull("sk_dpd")),
            "worst_dpd": F.col("sk_dpd"),
            "progress": divide_or_zero(installments_paid, "cnt_instalment"),
            "late": flag(is_past_due()),
            "late_by_default_rules": flag(F.col("sk_dpd_def") > 0),
            "recently_late": flag(is_recently_past_due(recent_months)),
        }
    )


def pos_cash_aggregates() -> dict[str, Column]:
    """Return the 12 feature aggregates over per-row or pre-aggregated ``RECORD_TOTALS``."""
    oldest_month = F.min("oldest_month")
    latest_month = F.max("latest_month")
    max_dpd = F.max("worst_dpd")
    return {
        "pos_record_count": F.sum("months"),
        "pos_months_oldest": oldest_month,
        "pos_months_most_recent": latest_month,
        "pos_dpd_max": max_dpd,
        "pos_dpd_mean": ratio_of_totals("sk_dpd", "delays"),
        "pos_dpd_def_max": F.max("sk_dpd_def"),
        "pos_installment_progress_mean": ratio_of_totals("progress", "rows"),
        "pos_month_span": latest_month - oldest_month,
        "pos_dpd_ratio": ratio_of_totals("late", "months"),
        "pos_dpd_def_ratio": ratio_of_totals("late_by_default_rules", "months"),
        "pos_recent_1y_dpd_ratio": ratio_of_totals("recently_late", "months"),
        "pos_has_dpd_flag": flag(max_dpd > 0),
    }


def build_pos_cash_features(
    pos_cash_balance: DataFrame, recent_months: float = RECENT_MONTHS
) -> DataFrame:
    """Build 12 delinquency and repayment progress features per client; undefined values are 0."""
    records = build_record_totals(pos_cash_balance, recent_months)
    return summarize_or_zero(records, CLIENT_ID, **pos_cash_aggregates())
