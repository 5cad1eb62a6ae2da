"""Point-in-time feature snapshots, each excluding data after its cutoff.

All cutoffs share one scan. Rows that every cutoff treats identically, such as those long before the
earliest, are pre-aggregated, and only the partial aggregates are replicated for each cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.features import bureau, installments
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import (
    AGG_FUNCTIONS,
    merge_aggregates,
    summarize,
    summarize_or_zero,
)
from lendloom.operators.joins import lookup_join
from lendloom.sources.schemas import BUREAU, CLIENT_ID, LOAN_ID

DAYS_PER_MONTH = 30
CUTOFF_MONTH = "cutoff_month"
CUTOFF_DAY = "cutoff_day"


def _loan_totals_at(cutoff: int) -> Column:
    """Aggregate a loan's totals as of a cutoff month, with month offsets relative to the cutoff."""
    within_cutoff = F.col("latest_month") <= cutoff
    totals = {
        name: AGG_FUNCTIONS[agg](F.when(within_cutoff, F.col(name)))
        for name, agg in bureau.LOAN_TOTALS.items()
    }
    totals["oldest_month"] -= cutoff
    totals["latest_month"] -= cutoff
    return F.struct(*(value.alias(name) for name, value in totals.items()))


def build_rollup_snapshots(
    credits: DataFrame, balances: DataFrame, cutoff_months: Sequence[int]
) -> DataFrame:
    """Build the bureau rollup per ``cutoff_month`` and client, with cutoff-relative offsets."""
    cutoffs = sorted(set(cutoff_months))
    loan_totals = summarize(
        bureau.build_monthly_totals(balances),
        LOAN_ID,
        per_cutoff=F.array(*map(_loan_totals_at, cutoffs)),
    )
    client_loans = filter_not_null(
        BUREAU.conform(credits, CLIENT_ID, LOAN_ID, "days_credit"), CLIENT_ID
    )
    exploded = lookup_join(client_loans, loan_totals, LOAN_ID).select(
        "*", F.posexplode(F.lit(cutoffs)).alias("index", CUTOFF_MONTH)
    )
    totals = F.col("per_cutoff")[F.col("index")]
    open_day = F.col("days_credit") - F.col(CUTOFF_MONTH) * DAYS_PER_MONTH
    loans = exploded.where(open_day <= 0).withColumns(
        {
            bureau.CREDIT_RECENCY: open_day,
            **{name: totals[name] for name in bureau.LOAN_TOTALS},
        }
    )
    return summarize(
        bureau.with_loan_features(loans),
        [CUTOFF_MONTH, CLIENT_ID],
        **bureau.rollup_aggregates(),
    )


def _count_matching_bounds(comparison: str, bounds: Sequence[int]) -> Column:
    return F.expr(" + ".join(f"if({comparison} {bound}, 1, 0)" for bound in bounds))


def build_installment_snapshots(
    payments: DataFrame, cutoff_days: Sequence[int]
) -> DataFrame:
    """Build the installment features per ``cutoff_day`` and client.

    An installment paid after a cutoff is treated as unpaid in that snapshot, and the lookback
    window ends at the cutoff.
    """
    cutoffs = sorted(set(cutoff_days))
    lookback_starts = [cutoff - installments.RECENT_DAYS for cutoff in cutoffs]
    buckets = {
        "not_yet_due": _count_matching_bounds("days_instalment >", cutoffs),
        "not_yet_paid": _count_matching_bounds("days_entry_payment >", cutoffs),
        "no_longer_recent": _count_matching_bounds(
            "days_instalment <", lookback_starts
        ),
    }
    bucket_totals = merge_aggregates(
        filter_not_null(
            installments.build_payment_totals(payments), "days_instalment"
        ).withColumns(buckets),
        [CLIENT_ID, *buckets],
        {**installments.INSTALMENT_TOTALS, "days_entry_payment": "max"},
    )
    cutoff = F.col(CUTOFF_DAY)
    due_day = F.col("days_instalment")
    paid_after_cutoff = F.col("days_entry_payment") > cutoff
    masked_payments = {
        name: F.when(paid_after_cutoff, None).otherwise(F.col(name))
        for name in installments.PAYMENT_TOTALS
    }
    # Each client has few pre-aggregated rows, so repartition before the explode rather than after.
    exploded = (
        bucket_totals.repartition(CLIENT_ID)
        .withColumn(CUTOFF_DAY, F.explode(F.lit(cutoffs)))
        .where(due_day <= cutoff)
        .withColumns({**masked_payments, "days_instalment": due_day - cutoff})
    )
    aggregates = installments.installment_aggregates(merged=True)
    return summarize_or_zero(exploded, [CUTOFF_DAY, CLIENT_ID], **aggregates)
