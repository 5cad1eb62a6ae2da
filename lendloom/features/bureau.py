"""Credit bureau features for loans at other lenders, aggregated from month to loan to client.

Rows are not deduplicated, string comparisons are exact, and null grouping keys are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import (
    any_flag,
    ratio_of_totals,
    build_aggregates,
    weighted_mean,
)
from lendloom.functions.flags import flag, is_recent
from lendloom.functions.numeric import divide_or_zero, parse_double
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import (
    AggSpec,
    merge_aggregates,
    summarize,
    summarize_or_zero,
)
from lendloom.operators.joins import lookup_join
from lendloom.sources.schemas import BUREAU, BUREAU_BALANCE, CLIENT_ID, LOAN_ID, Source

RECENT_CREDIT_DAYS = 365
RECENT_DELAY_PERIOD = 3
CREDIT_RECENCY = "bureau_days_credit_most_recent"

# Partial aggregates needed for the loan features, mapped to their merge functions.
LOAN_TOTALS: AggSpec = {
    "months": "sum",
    "late_months": "sum",
    "oldest_month": "min",
    "latest_month": "max",
    "worst_level": "max",
}

LOAN_LEVEL = Source(
    "loan_level_join",
    required={
        CLIENT_ID: "bigint",
        LOAN_ID: "bigint",
        "bureau_balance_dpd_max": "double",
        "bureau_balance_dpd_ratio": "double",
        "bureau_balance_has_positive_dpd": "int",
        "bureau_balance_month_span": "double",
        CREDIT_RECENCY: "double",
        "bureau_balance_oldest_month": "double",
        "bureau_balance_most_recent_month": "double",
    },
)

# Statistics computed over each client's loans, in output order.
CLIENT_STATISTICS = {
    LOAN_ID: ("count",),
    "bureau_balance_dpd_max": ("max", "mean"),
    "bureau_balance_dpd_ratio": ("mean", "max"),
    "bureau_balance_has_positive_dpd": ("sum", "mean"),
    "bureau_balance_month_span": ("mean", "max"),
    CREDIT_RECENCY: ("max", "min"),
    "bureau_balance_oldest_month": ("max", "min"),
    "bureau_balance_most_recent_month": ("max", "min"),
}

# Default set of additional statistics over each client's credits.
CREDIT_STATISTICS = {
    "days_credit": ("min", "max", "mean"),
    "amt_credit_sum": ("sum", "mean", "max"),
    "amt_credit_sum_debt": ("sum", "mean"),
    "amt_credit_max_overdue": ("count", "max"),
}


def is_active() -> Column:
    """Return whether a bureau credit is active."""
    return F.col("credit_active") == "Active"


def is_closed() -> Column:
    """Return whether a credit is closed. Sold or written-off ones are neither active nor closed."""
    return F.col("credit_active") == "Closed"


def delay_level() -> Column:
    """Parse the status as a delinquency level, 0 (current) to 5; null for codes such as C and X."""
    status = F.col("status")
    # Skip parsing for 0, C and X, which cover nearly all rows.
    return F.when(status == "0", 0.0).when(~status.isin("C", "X"), parse_double(status))


def build_bureau_features(
    bureau: DataFrame, recent_days: float = RECENT_CREDIT_DAYS
) -> DataFrame:
    """Build 13 volume, recency, arrears and leverage features per client; undefined values are 0.

    Pre-aggregating by loan turns both distinct loan counts into plain counts, and reduces skew by
    distributing clients with many loans across tasks.
    """
    active = is_active()
    loans = summarize(
        filter_not_null(BUREAU.conform(bureau), CLIENT_ID),
        [CLIENT_ID, LOAN_ID],
        reports=F.count("*"),
        active=F.count_if(active),
        closed=F.count_if(is_closed()),
        overdue=F.count_if(F.col("amt_credit_max_overdue") > 0),
        newest=F.max("days_credit"),
        oldest=F.min("days_credit"),
        debt=F.sum(F.when(active, F.col("amt_credit_sum_debt"))),
        lent=F.sum(F.when(active, F.col("amt_credit_sum"))),
        arrears=F.max(F.when(active, F.col("amt_credit_max_overdue"))),
    )
    active_count = F.sum("active")
    closed_count = F.sum("closed")
    latest_day = F.max("newest")
    oldest_day = F.min("oldest")
    total_debt = F.sum("debt")
    total_credit = F.sum("lent")
    return summarize_or_zero(
        loans,
        CLIENT_ID,
        bureau_total_loan_count=F.count(LOAN_ID),
        bureau_active_loan_count=active_count,
        bureau_closed_loan_count=closed_count,
        bureau_active_loan_ratio=F.try_divide(
            active_count, active_count + closed_count
        ),
        bureau_days_credit_most_recent=latest_day,
        bureau_days_credit_oldest=oldest_day,
        bureau_days_credit_span=latest_day - oldest_day,
        bureau_overdue_loan_ratio=ratio_of_totals("overdue", "reports"),
        bureau_active_amt_credit_sum_debt_sum=total_debt,
        bureau_active_amt_credit_sum_sum=total_credit,
        bureau_active_debt_ratio=F.try_divide(total_debt, total_credit),
        bureau_active_amt_credit_max_overdue_max=F.max("arrears"),
        bureau_recent_1y_loan_count=F.count(
            F.when(is_recent("newest", recent_days), F.col(LOAN_ID))
        ),
    )


def build_monthly_totals(
    bureau_balance: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Map each monthly record to partial ``LOAN_TOTALS`` that can be merged in any order."""
    monthly_records = filter_not_null(
        BUREAU_BALANCE.conform(bureau_balance, keep=keep), LOAN_ID
    )
    month = F.col("months_balance")
    return (
        monthly_records.withColumn("worst_level", delay_level())
        .withColumns(
            {
                "months": flag(F.isnotnull(month)),
                "late_months": flag(F.col("worst_level") > 0),
                "oldest_month": month,
                "latest_month": month,
            }
        )
        .select(*keep, LOAN_ID, *LOAN_TOTALS)
    )


def with_loan_features(totals: DataFrame) -> DataFrame:
    """Replace ``LOAN_TOTALS`` with the 7 loan features, all null for loans with no history."""
    oldest_month = F.col("oldest_month")
    latest_month = F.col("latest_month")
    max_level = F.col("worst_level")
    features = {
        "bureau_balance_record_count": F.col("months"),
        "bureau_balance_oldest_month": F.zeroifnull(oldest_month),
        "bureau_balance_most_recent_month": F.zeroifnull(latest_month),
        "bureau_balance_dpd_max": F.zeroifnull(max_level),
        "bureau_balance_month_span": F.zeroifnull(latest_month - oldest_month),
        "bureau_balance_dpd_ratio": divide_or_zero("late_months", "months"),
        "bureau_balance_has_positive_dpd": flag(max_level > 0),
    }
    has_history = F.isnotnull("months")
    return totals.withColumns(
        {name: F.when(has_history, value) for name, value in features.items()}
    ).drop(*LOAN_TOTALS)


def build_loan_features(bureau_balance: DataFrame) -> DataFrame:
    """Build 7 history length and delinquency features per bureau loan; undefined values are 0."""
    return with_loan_features(
        merge_aggregates(build_monthly_totals(bureau_balance), LOAN_ID, LOAN_TOTALS)
    )


def build_loan_level(
    bureau: DataFrame, loan_features: DataFrame, client_features: DataFrame
) -> DataFrame:
    """Join loan and client features onto every ``bureau`` row, preserving nulls."""
    credits = BUREAU.conform(bureau, CLIENT_ID, LOAN_ID)
    loans = lookup_join(credits, loan_features, LOAN_ID)
    return lookup_join(loans, client_features, CLIENT_ID, keys_from=credits)


def join_credit_history(bureau: DataFrame, loan_features: DataFrame) -> DataFrame:
    """Join loan features onto credits, using each credit's own ``days_credit`` as its recency."""
    credits = BUREAU.conform(bureau, CLIENT_ID, LOAN_ID, "days_credit")
    loans = lookup_join(filter_not_null(credits, CLIENT_ID), loan_features, LOAN_ID)
    return loans.withColumnRenamed("days_credit", CREDIT_RECENCY)


def _client_aggregates(has_recent_dpd: Column) -> dict[str, Column]:
    return {
        **build_aggregates(CLIENT_STATISTICS),
        "bureau_balance_dpd_ratio_weighted_mean": weighted_mean(
            "bureau_balance_dpd_ratio", "bureau_balance_month_span"
        ),
        "has_recent_dpd": has_recent_dpd,
    }


def is_recent_and_late(recency: str, period: float = RECENT_DELAY_PERIOD) -> Column:
    """Return whether a loan's ``recency`` is within ``period`` and it has ever been past due."""
    return is_recent(recency, period, inclusive=True) & (
        F.col("bureau_balance_dpd_max") > 0
    )


def build_client_bureau_features(
    loan_level: DataFrame,
    recency: str = CREDIT_RECENCY,
    period: float = RECENT_DELAY_PERIOD,
) -> DataFrame:
    """Build 17 features per client from any loan-level table; undefined values stay null.

    By default ``has_recent_dpd`` uses a three-day lookback. Pass
    ``recency="bureau_balance_most_recent_month"`` for a three-month lookback.
    """
    loans = filter_not_null(LOAN_LEVEL.conform(loan_level), CLIENT_ID)
    return summarize(
        loans,
        CLIENT_ID,
        **_client_aggregates(any_flag(is_recent_and_late(recency, period))),
    )


def rollup_aggregates() -> dict[str, Column]:
    """Return the 17 client aggregates over ``join_credit_history``, using client-level recency.

    Recency is the client's latest origination day, or 0 if unknown. Computing it in the same
    aggregation is equivalent to using ``build_loan_level`` but avoids a join on the client ID.
    """
    latest_day = F.zeroifnull(F.max(CREDIT_RECENCY))
    recently_opened = is_recent(latest_day, RECENT_DELAY_PERIOD, inclusive=True)
    return {
        **_client_aggregates(
            flag(recently_opened & (F.max("bureau_balance_dpd_max") > 0))
        ),
        f"{CREDIT_RECENCY}_max": latest_day,
        f"{CREDIT_RECENCY}_min": latest_day,
    }


def aggregate_loans_by_client(bureau: DataFrame, loan_features: DataFrame) -> DataFrame:
    """Aggregate bureau credits and precomputed loan features into 17 features per client."""
    return summarize(
        join_credit_history(bureau, loan_features), CLIENT_ID, **rollup_aggregates()
    )


def build_bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Build 17 delinquency and history length features per client; undefined values stay null."""
    return aggregate_loans_by_client(
        BUREAU.conform(bureau), build_loan_features(bureau_balance)
    )
