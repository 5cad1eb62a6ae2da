"""Instalment settlement dates, accounting for partial payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.functions.aggregates import total
from lendloom.functions.numeric import clip_lower
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.skew import aggregate_with_skew_handling
from lendloom.sources.schemas import CLIENT_CONTRACT_KEY, INSTALLMENTS_PAYMENTS
from lendloom.sources.tables import read_source

INSTALMENT_KEY = (*CLIENT_CONTRACT_KEY, "num_instalment_number")

# A shortfall of up to half a cent still settles an instalment.
TOLERANCE = 0.005


def _settle(rows: DataFrame) -> DataFrame:
    """Compute settlement per instalment, pre-aggregating so each window has one row per day."""
    payment_day = F.col("days_entry_payment")
    payment_amount = F.when(F.isnotnull(payment_day), F.col("amt_payment"))
    daily_payments = summarize(
        rows.distinct(),
        [*INSTALMENT_KEY, "days_entry_payment"],
        due_day=F.max("days_instalment"),
        amt_due=F.max("amt_instalment"),
        payments=F.count(payment_amount),
        paid=F.sum(payment_amount),
    )
    instalment_window = Window.partitionBy(*INSTALMENT_KEY).orderBy(payment_day)
    running_window = instalment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = instalment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_covered = (
        F.sum("paid").over(running_window)
        >= F.max("amt_due").over(full_window) - TOLERANCE
    )
    settled_day = F.min(F.when(F.col("covered"), payment_day))
    return summarize(
        daily_payments.withColumn("covered", is_covered),
        INSTALMENT_KEY,
        due_day=F.max("due_day"),
        amt_due=F.max("amt_due"),
        payment_count=F.sum("payments"),
        amt_paid=total("paid"),
        settled_day=settled_day,
        days_late=clip_lower(settled_day - F.max("due_day")),
    )


def settle_installments(installments: DataFrame) -> DataFrame:
    """Return one row per instalment, with the first day cumulative payments covered the amount due.

    Resent rows are deduplicated, and a later reversal does not undo a settlement.
    """
    payments = INSTALLMENTS_PAYMENTS.conform(
        installments, *INSTALLMENTS_PAYMENTS.required, *INSTALMENT_KEY
    )
    return aggregate_with_skew_handling(
        filter_not_null(payments, *INSTALMENT_KEY), CLIENT_CONTRACT_KEY, _settle
    )


def installment_settlement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Determine when each instalment was settled in full by combining its payment rows."""
    return settle_installments(read_source(spark, input_dir, INSTALLMENTS_PAYMENTS))
