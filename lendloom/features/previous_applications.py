"""Features from clients' previous applications to this lender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import span, build_aggregates
from lendloom.functions.flags import flag, is_recent
from lendloom.functions.numeric import divide_or_zero
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize_or_zero
from lendloom.sources.schemas import CLIENT_ID, CONTRACT_ID, PREVIOUS_APPLICATION

RECENT_APPLICATION_DAYS = 365

# Statistics computed over loan amounts and terms, in output order.
TERM_STATISTICS = {
    "amt_credit": ("mean", "max"),
    "amt_application": ("mean",),
    "amt_annuity": ("mean",),
    "cnt_payment": ("mean", "max"),
}


def is_approved() -> Column:
    """Return whether a previous application was approved."""
    return F.col("name_contract_status") == "Approved"


def is_refused() -> Column:
    """Return whether a previous application was refused."""
    return F.col("name_contract_status") == "Refused"


def granted_to_requested_ratio() -> Column:
    """Return the granted amount divided by the requested amount, or 0 if undefined."""
    return divide_or_zero("amt_credit", "amt_application")


def granted_minus_requested() -> Column:
    """Return the granted amount minus the requested amount."""
    return F.col("amt_credit") - F.col("amt_application")


def build_previous_application_features(
    previous_application: DataFrame, recent_days: float = RECENT_APPLICATION_DAYS
) -> DataFrame:
    """Build 18 approval, recency and amount features per client; undefined values are 0.

    The approval and refusal ratios divide row counts by the distinct application count, so
    duplicate rows can push them above 1.
    """
    application_count = F.count_distinct(CONTRACT_ID)
    approved_count = F.count_if(is_approved())
    refused_count = F.count_if(is_refused())
    return summarize_or_zero(
        filter_not_null(PREVIOUS_APPLICATION.conform(previous_application), CLIENT_ID),
        CLIENT_ID,
        prev_app_count=application_count,
        prev_approved_count=approved_count,
        prev_refused_count=refused_count,
        prev_days_decision_most_recent=F.max("days_decision"),
        prev_days_decision_oldest=F.min("days_decision"),
        prev_last_1y_app_count=F.count_if(is_recent("days_decision", recent_days)),
        **build_aggregates(TERM_STATISTICS, prefix="prev_"),
        prev_credit_to_application_ratio_mean=F.avg(granted_to_requested_ratio()),
        prev_credit_minus_application_mean=F.avg(granted_minus_requested()),
        prev_approval_ratio=F.try_divide(approved_count, application_count),
        prev_refused_ratio=F.try_divide(refused_count, application_count),
        prev_has_refused_flag=flag(refused_count > 0),
        prev_days_decision_span=span("days_decision"),
    )
