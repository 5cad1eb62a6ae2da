"""Delinquency history per contract and per client.

Rows are aggregated by month before any window function, so window size is bounded by the number
of reported months, regardless of how many rows a contract or client has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.bureau import delay_level
from lendloom.features.pos_cash import is_past_due
from lendloom.functions.flags import flag
from lendloom.functions.numeric import is_whole_number
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import union_by_name
from lendloom.operators.series import (
    FIRST_STEP,
    max_per_step,
    pack_maxima,
    map_slots,
    unpack,
)
from lendloom.operators.skew import aggregate_with_skew_handling
from lendloom.sources.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    CLIENT_CONTRACT_KEY,
    LOAN_ID,
    POS_CASH_BALANCE,
    Source,
    Tables,
)
from lendloom.sources.tables import read_source, read_sources

MONTH = "months_balance"
ROLLING_MONTHS = 12

# Each bureau row joins to years of monthly rows, so the hot-key threshold is lower than usual.
HOT_CLIENT_ROWS = 10_000

# Aggregates a client's late flags for one month into counts of reported and late loans and contracts.
_MONTH_COUNTS = """struct(
    count(outside[{slot}]) AS outside_loans,
    count_if(outside[{slot}] = 1) AS outside_late_loans,
    count(own[{slot}]) AS own_contracts,
    count_if(own[{slot}] = 1) AS own_late_contracts)"""


def _filter_whole_months(
    source: Source, table: DataFrame, ids: Sequence[str], value: str
) -> DataFrame:
    return filter_not_null(source.conform(table, *ids, MONTH, value), *ids).where(
        is_whole_number(MONTH)
    )


def find_episodes(pos_cash_balance: DataFrame) -> DataFrame:
    """Return one row per delinquency episode: a contract's run of consecutive past-due months.

    The outcome is ``cured`` if the following month is reported, ``open`` if no later month is
    reported, and ``gap`` otherwise.
    """
    balances = _filter_whole_months(
        POS_CASH_BALANCE, pos_cash_balance, CLIENT_CONTRACT_KEY, "sk_dpd"
    )
    monthly_dpd = max_per_step(
        balances, CLIENT_CONTRACT_KEY, MONTH, "sk_dpd", F.col("sk_dpd")
    )
    month = F.col(MONTH)
    contract_window = Window.partitionBy(*CLIENT_CONTRACT_KEY).orderBy(MONTH)
    late_months = (
        monthly_dpd.withColumn("next_month", F.lead(month).over(contract_window))
        .where(is_past_due())
        .withColumn("starts", 1 - flag(F.lag(month).over(contract_window) == month - 1))
        .withColumn("episode_no", F.sum("starts").over(contract_window).cast("int"))
    )
    end_month = F.max(month)
    next_reported_month = F.max_by("next_month", month)
    outcome = F.when(F.isnull(next_reported_month), "open").when(
        next_reported_month == end_month + 1, "cured"
    )
    return summarize(
        late_months,
        [*CLIENT_CONTRACT_KEY, "episode_no"],
        start_month=F.min(month),
        end_month=end_month,
        month_count=F.count("*"),
        dpd_max=F.max("sk_dpd"),
        outcome=outcome.otherwise("gap"),
    )


def _count_months(packed: DataFrame) -> DataFrame:
    """Build each client's monthly timeline from the packed late flags of loans and contracts."""
    client_counts = summarize(
        packed, [CLIENT_ID, FIRST_STEP], counts=map_slots(_MONTH_COUNTS)
    )
    timeline = (
        unpack(client_counts, CLIENT_ID, MONTH, "counts")
        .select(CLIENT_ID, MONTH, "counts.*")
        .where("outside_loans + own_contracts > 0")
    )
    rolling_window = (
        Window.partitionBy(CLIENT_ID).orderBy(MONTH).rangeBetween(1 - ROLLING_MONTHS, 0)
    )
    is_late = F.greatest("outside_late_loans", "own_late_contracts") > 0
    return timeline.withColumn(
        "late_months_12m", F.sum(flag(is_late)).over(rolling_window)
    )


def build_client_timeline(tables: Tables) -> DataFrame:
    """Count reported and delinquent external loans and internal contracts per client and month.

    The late flags are shuffled by client once, in packed form. The derived counts are much wider,
    so the 12-month rolling window reuses that partitioning.
    """
    external_balances = _filter_whole_months(
        BUREAU_BALANCE, tables[BUREAU_BALANCE], [LOAN_ID], "status"
    )
    internal_balances = _filter_whole_months(
        POS_CASH_BALANCE, tables[POS_CASH_BALANCE], CLIENT_CONTRACT_KEY, "sk_dpd"
    )
    loan_flags = pack_maxima(
        external_balances, LOAN_ID, MONTH, "outside", flag(delay_level() > 0)
    )
    contract_flags = pack_maxima(
        internal_balances, CLIENT_CONTRACT_KEY, MONTH, "own", flag(is_past_due())
    )
    bureau_keys = filter_not_null(
        BUREAU.conform(tables[BUREAU], CLIENT_ID, LOAN_ID), CLIENT_ID, LOAN_ID
    )
    # Include the bureau balances in task sizing: they join the loan partitions, then the client ones.
    external_row_count = tables[BUREAU_BALANCE].count()
    client_loans = aggregate_with_skew_handling(
        bureau_keys, LOAN_ID, lambda df: df.distinct(), extra_rows=external_row_count
    )
    return aggregate_with_skew_handling(
        union_by_name(
            [
                lookup_join(
                    client_loans, loan_flags, LOAN_ID, "inner", keys_from=bureau_keys
                ),
                contract_flags,
            ]
        ),
        CLIENT_ID,
        _count_months,
        hot_rows=HOT_CLIENT_ROWS,
        keys_from=union_by_name(
            [bureau_keys.select(CLIENT_ID), internal_balances.select(CLIENT_ID)]
        ),
        extra_rows=external_row_count,
    )


def delinquency_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each contract's delinquency episodes, with duration, maximum days past due and outcome."""
    return find_episodes(read_source(spark, input_dir, POS_CASH_BALANCE))


def client_monthly_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine external and internal delinquency per client and month, with a rolling 12-month count."""
    return build_client_timeline(
        read_sources(spark, input_dir, BUREAU, BUREAU_BALANCE, POS_CASH_BALANCE)
    )
