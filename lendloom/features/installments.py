"""Installment payment features for clients' previous contracts.

Unpaid installments have null days past due (DPD) and a null payment ratio. They are excluded from
those means, and count as neither late nor underpaid in the late and underpayment rates.

Features are computed from partial aggregates, each covering one or more rows. Jobs that need to
join or replicate rows can therefore pre-aggregate them to reduce the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import (
    TREND_TOTALS,
    ratio_of_totals,
    slope_from_totals,
    trend_slope,
    trend_terms,
)
from lendloom.functions.flags import flag, is_recent, is_underpaid
from lendloom.functions.numeric import clip_lower, divide_or_null
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import AggSpec, summarize_or_zero
from lendloom.operators.reshape import aggregate_to_rows
from lendloom.sources.schemas import CLIENT_ID, INSTALLMENTS_PAYMENTS

RECENT_DAYS = 90
SEVERE_DELAY_DAYS = 30
LOOKBACK_DAYS = (30, 90, 180, 365, 730)

# Partial aggregates needed for the payment features, mapped to their merge functions. The last
# entries summarize the due days of rows with non-null DPD, for the trend slope.
PAYMENT_TOTALS: AggSpec = {
    "delays": "sum",
    "dpd": "sum",
    "worst_dpd": "max",
    "late": "sum",
    "severely_late": "sum",
    "ratios": "sum",
    "payment_ratio": "sum",
    "least_ratio": "min",
    "underpaid": "sum",
    **dict.fromkeys(TREND_TOTALS, "sum"),
    "first_day": "min",
    "last_day": "max",
}
INSTALMENT_TOTALS: AggSpec = {"rows": "sum", "days_instalment": "max", **PAYMENT_TOTALS}


def payment_delay() -> Column:
    """Return the days from due date to payment date; negative for early payments."""
    return F.expr("days_entry_payment - days_instalment")


def is_due_within(days: float) -> Column:
    """Return whether an installment was due within the last ``days`` days, inclusive."""
    return is_recent("days_instalment", days, inclusive=True)


def build_payment_totals(
    installments: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null client ID and add per-row ``INSTALMENT_TOTALS`` columns."""
    payments = filter_not_null(
        INSTALLMENTS_PAYMENTS.conform(installments, keep=keep), CLIENT_ID
    )
    dpd = F.col("dpd")
    payment_ratio = F.col("payment_ratio")
    due_day = F.col("day")
    base_columns = {
        "dpd": clip_lower(payment_delay()),
        "payment_ratio": clip_lower(divide_or_null("amt_payment", "amt_instalment")),
        "underpaid": flag(is_underpaid("amt_payment", "amt_instalment")),
        "day": F.when(F.isnotnull(payment_delay()), F.col("days_instalment")),
    }
    derived_columns = {
        "rows": F.lit(1),
        "delays": flag(F.isnotnull(dpd)),
        "worst_dpd": dpd,
        "late": flag(dpd > 0),
        "severely_late": flag(dpd > SEVERE_DELAY_DAYS),
        "ratios": flag(F.isnotnull(payment_ratio)),
        "least_ratio": payment_ratio,
        **trend_terms(dpd, due_day),
        "first_day": due_day,
        "last_day": due_day,
    }
    return payments.withColumns(base_columns).withColumns(derived_columns)


def _payment_behavior_aggregates(condition: Column) -> dict[str, Column]:
    return {
        "row_count": F.sum(F.when(condition, F.col("rows"))),
        "dpd_mean": ratio_of_totals("dpd", "delays", condition),
        "dpd_max": F.max(F.when(condition, F.col("worst_dpd"))),
        "late_ratio": ratio_of_totals("late", "rows", condition),
        "low_payment_ratio": ratio_of_totals("underpaid", "rows", condition),
    }


def _payment_trend_slope(merged: bool) -> Column:
    if not merged:
        return trend_slope("dpd", "days_instalment")
    slope = slope_from_totals("delays", "dpd")
    return F.when(F.min("first_day") < F.max("last_day"), slope)


def installment_aggregates(
    recent_days: float = RECENT_DAYS, merged: bool = False
) -> dict[str, Column]:
    """Return the 10 feature aggregates over ``build_payment_totals``, for batch or streaming.

    Set ``merged`` for pre-aggregated input. A row must not mix recent and non-recent installments.
    """
    recent = is_due_within(recent_days)
    return {
        "inst_dpd_mean": ratio_of_totals("dpd", "delays"),
        "inst_dpd_max": F.max("worst_dpd"),
        "inst_late_ratio": ratio_of_totals("late", "rows"),
        "inst_dpd_30_ratio": ratio_of_totals("severely_late", "rows"),
        "inst_payment_ratio_mean": ratio_of_totals("payment_ratio", "ratios"),
        "inst_payment_ratio_min": F.min("least_ratio"),
        "inst_low_payment_ratio": ratio_of_totals("underpaid", "rows"),
        "inst_recent_dpd_mean_90d": ratio_of_totals("dpd", "delays", recent),
        "inst_recent_late_ratio_90d": ratio_of_totals("late", "rows", recent),
        "inst_dpd_trend": _payment_trend_slope(merged),
    }


def build_installments_features(
    installments: DataFrame, recent_days: float = RECENT_DAYS
) -> DataFrame:
    """Build 10 delinquency, underpayment and trend features per client; undefined values are 0."""
    payments = build_payment_totals(installments)
    return summarize_or_zero(payments, CLIENT_ID, **installment_aggregates(recent_days))


def build_lookback_features(
    installments: DataFrame, periods: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Build payment behavior features per client and lookback window; empty windows yield zeros.

    All windows are aggregated in a single pass and then unpivoted to rows.
    """
    window_aggs = [
        {
            "window_days": F.lit(days),
            **_payment_behavior_aggregates(is_due_within(days)),
        }
        for days in periods
    ]
    return aggregate_to_rows(
        build_payment_totals(installments), window_aggs, by=[CLIENT_ID]
    ).fillna(0)
