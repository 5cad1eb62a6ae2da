"""Credit exposure per applicant and a watch list of applicants with deteriorating repayment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendloom.features.bureau import is_active
from lendloom.features.installments import build_installments_features
from lendloom.functions.aggregates import total
from lendloom.functions.numeric import round_for_comparison
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import last_per_group, summarize
from lendloom.operators.joins import left_join_all
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    CLIENT_ID,
    CLIENT_CONTRACT_KEY,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendloom.sources.tables import read_sources

WATCH_LIST_SIZE = 100


def outside_debt(bureau: DataFrame) -> DataFrame:
    """Sum each client's outstanding debt on active credits at other lenders."""
    credits = BUREAU.conform(bureau, CLIENT_ID, "credit_active", "amt_credit_sum_debt")
    active_debt = total(F.when(is_active(), F.col("amt_credit_sum_debt")))
    return summarize(
        filter_not_null(credits, CLIENT_ID), CLIENT_ID, outside_debt=active_debt
    )


def own_debt(previous_application: DataFrame, pos_cash_balance: DataFrame) -> DataFrame:
    """Sum remaining instalments times annuity per client, as of each contract's latest month."""
    order_columns = ["months_balance", "received_at", "cnt_instalment_future"]
    balances = POS_CASH_BALANCE.conform(
        pos_cash_balance, *CLIENT_CONTRACT_KEY, *order_columns
    )
    valid_balances = filter_not_null(
        balances, *CLIENT_CONTRACT_KEY, "months_balance", "cnt_instalment_future"
    )
    terms = PREVIOUS_APPLICATION.conform(
        previous_application, *CLIENT_CONTRACT_KEY, "amt_annuity"
    )
    annuities = summarize(terms, CLIENT_CONTRACT_KEY, annuity=F.max("amt_annuity"))
    latest_balances = last_per_group(valid_balances, CLIENT_CONTRACT_KEY, order_columns)
    return summarize(
        latest_balances.join(annuities, list(CLIENT_CONTRACT_KEY)),
        CLIENT_ID,
        own_debt=F.sum(F.col("cnt_instalment_future") * F.col("annuity")),
    )


def client_total_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each applicant's external debt, internal debt and requested credit, with the ratio to income."""
    tables = read_sources(
        spark, input_dir, APPLICATION, BUREAU, PREVIOUS_APPLICATION, POS_CASH_BALANCE
    )
    applicants = APPLICATION.conform(
        tables[APPLICATION], CLIENT_ID, "amt_credit", "amt_income_total"
    )
    debts = [
        outside_debt(tables[BUREAU]),
        own_debt(tables[PREVIOUS_APPLICATION], tables[POS_CASH_BALANCE]),
    ]
    exposure = F.expr("outside_debt + own_debt + amt_credit")
    income = F.col("amt_income_total")
    return (
        left_join_all(applicants, debts, CLIENT_ID)
        .fillna(0, ["outside_debt", "own_debt", "amt_credit"])
        .select(
            CLIENT_ID,
            "outside_debt",
            "own_debt",
            exposure.alias("total_exposure"),
            F.when(income > 0, exposure / income).alias("exposure_to_income"),
        )
    )


def deteriorating_clients(
    spark: SparkSession, input_dir: str, size: int = WATCH_LIST_SIZE
) -> DataFrame:
    """Rank recently late applicants by steepest rise in days past due, with their external debt."""
    tables = read_sources(spark, input_dir, APPLICATION, INSTALLMENTS_PAYMENTS, BUREAU)
    trend = round_for_comparison("inst_dpd_trend")
    sort_order = [trend.desc(), F.col(CLIENT_ID)]
    watch_list = (
        build_installments_features(tables[INSTALLMENTS_PAYMENTS])
        .where((trend > 0) & (F.col("inst_recent_late_ratio_90d") > 0))
        .join(
            APPLICATION.conform(tables[APPLICATION], CLIENT_ID), CLIENT_ID, "left_semi"
        )
        .orderBy(*sort_order)
        .limit(size)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
            CLIENT_ID,
            "inst_dpd_trend",
            "inst_recent_late_ratio_90d",
            "inst_dpd_max",
        )
    )
    with_debt = left_join_all(watch_list, [outside_debt(tables[BUREAU])], CLIENT_ID)
    return with_debt.select(*watch_list.columns, "outside_debt")
