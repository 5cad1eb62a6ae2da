"""Repayment features, client rollups and vintage curves for the lender's internal contracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.installments import SEVERE_DELAY_DAYS, payment_delay
from lendloom.features.previous_applications import is_approved
from lendloom.functions.aggregates import weighted_mean
from lendloom.functions.flags import flag
from lendloom.functions.numeric import clip_lower
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import union_by_name
from lendloom.operators.series import max_per_step
from lendloom.sources.schemas import (
    CLIENT_ID,
    CLIENT_CONTRACT_KEY,
    CONTRACT_ID,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    Tables,
)
from lendloom.sources.tables import read_sources

CONTRACT_SOURCES = (PREVIOUS_APPLICATION, POS_CASH_BALANCE, INSTALLMENTS_PAYMENTS)
DAYS_PER_YEAR = 365
INSTALMENT_NUMBER = "num_instalment_number"


def build_contract_features(tables: Tables) -> DataFrame:
    """Build one feature row per client and contract found in any of the three contract sources.

    The sources are unioned and aggregated together, using one shuffle instead of two outer joins.
    """
    terms = PREVIOUS_APPLICATION.conform(tables[PREVIOUS_APPLICATION])
    balances = POS_CASH_BALANCE.conform(
        tables[POS_CASH_BALANCE], *CLIENT_CONTRACT_KEY, "sk_dpd"
    )
    payments = INSTALLMENTS_PAYMENTS.conform(tables[INSTALLMENTS_PAYMENTS])
    combined = union_by_name(
        [
            terms.withColumn("approved", flag(is_approved())),
            balances.withColumn("is_month", F.lit(True)),
            payments.withColumns(
                {"is_instalment": F.lit(True), "dpd": clip_lower(payment_delay())}
            ),
        ]
    )
    return summarize(
        filter_not_null(combined, *CLIENT_CONTRACT_KEY),
        CLIENT_CONTRACT_KEY,
        approved=F.max("approved"),
        days_decision=F.max("days_decision"),
        amt_credit=F.max("amt_credit"),
        pos_rows=F.count("is_month"),
        pos_dpd_max=F.max("sk_dpd"),
        inst_rows=F.count("is_instalment"),
        inst_dpd_max=F.max("dpd"),
        inst_late_ratio=F.try_divide(
            F.count_if(F.col("dpd") > 0), F.count("is_instalment")
        ),
        amt_paid=F.sum("amt_payment"),
    )


def roll_up_contracts(contracts: DataFrame) -> DataFrame:
    """Aggregate contracts to one row per client. A contract is "serviced" if it has instalments."""
    is_serviced = F.col("inst_rows") > 0
    credit = F.col("amt_credit")
    is_serviced_with_date = is_serviced & F.isnotnull("days_decision")
    latest_contract = F.max(
        F.when(
            is_serviced_with_date,
            F.struct("days_decision", CONTRACT_ID, "inst_late_ratio"),
        )
    )
    return summarize(
        contracts,
        CLIENT_ID,
        contract_count=F.count("*"),
        serviced_count=F.count_if(is_serviced),
        late_contract_count=F.count_if(F.greatest("inst_dpd_max", "pos_dpd_max") > 0),
        late_ratio_mean=F.avg("inst_late_ratio"),
        late_ratio_max=F.max("inst_late_ratio"),
        late_ratio_weighted_mean=weighted_mean(
            "inst_late_ratio", F.when(is_serviced & (credit > 0), credit)
        ),
        latest_sk_id_prev=latest_contract[CONTRACT_ID],
        latest_late_ratio=latest_contract["inst_late_ratio"],
    )


def build_vintage_curves(
    previous_application: DataFrame, installments: DataFrame
) -> DataFrame:
    """Compute cumulative severe delinquency per yearly cohort and instalment number.

    Each contract enters the running total once, at its first severely late instalment.
    """
    approved = PREVIOUS_APPLICATION.conform(previous_application).where(
        is_approved() & (F.col("days_decision") <= 0)
    )
    contracts = summarize(
        filter_not_null(approved, *CLIENT_CONTRACT_KEY),
        CLIENT_CONTRACT_KEY,
        vintage=F.floor(-F.max("days_decision") / DAYS_PER_YEAR),
    )
    payments = INSTALLMENTS_PAYMENTS.conform(
        installments, *INSTALLMENTS_PAYMENTS.required, INSTALMENT_NUMBER
    )
    valid_payments = filter_not_null(payments, *CLIENT_CONTRACT_KEY, INSTALMENT_NUMBER)
    is_severe = flag(payment_delay() > SEVERE_DELAY_DAYS)
    schedule = max_per_step(
        valid_payments, CLIENT_CONTRACT_KEY, INSTALMENT_NUMBER, "severe", is_severe
    )
    instalment_number = F.col(INSTALMENT_NUMBER)
    contract_window = Window.partitionBy(*CLIENT_CONTRACT_KEY)
    first_severe = F.min(F.when(F.col("severe") == 1, instalment_number)).over(
        contract_window
    )
    cohort_counts = summarize(
        schedule.join(contracts, list(CLIENT_CONTRACT_KEY)).withColumn(
            "first_severe", first_severe
        ),
        ["vintage", INSTALMENT_NUMBER],
        observed_contracts=F.count("*"),
        newly_severe=F.count_if(instalment_number == F.col("first_severe")),
    )
    cumulative_severe = F.sum("newly_severe").over(
        Window.partitionBy("vintage").orderBy(INSTALMENT_NUMBER)
    )
    return cohort_counts.join(
        summarize(contracts, "vintage", cohort_size=F.count("*")), "vintage"
    ).select(
        "vintage",
        INSTALMENT_NUMBER,
        "cohort_size",
        "observed_contracts",
        cumulative_severe.alias("severe_contracts"),
        (cumulative_severe / F.col("cohort_size")).alias("severe_rate"),
    )


def contract_repayment_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the terms, monthly delinquency and payments of each internal contract."""
    return build_contract_features(read_sources(spark, input_dir, *CONTRACT_SOURCES))


def internal_contract_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate internal payment history by contract, then by client."""
    return roll_up_contracts(contract_repayment_features(spark, input_dir))


def vintage_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare yearly cohorts by the share of contracts over 30 days late by each instalment."""
    tables = read_sources(spark, input_dir, PREVIOUS_APPLICATION, INSTALLMENTS_PAYMENTS)
    return build_vintage_curves(
        tables[PREVIOUS_APPLICATION], tables[INSTALLMENTS_PAYMENTS]
    )
