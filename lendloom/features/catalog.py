"""Feature table definitions: keys, columns, sources and builders."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.features.bureau import (
    build_bureau_features,
    build_bureau_rollup,
    build_loan_features,
)
from lendloom.features.installments import build_installments_features
from lendloom.features.pos_cash import build_pos_cash_features
from lendloom.features.previous_applications import build_previous_application_features
from lendloom.session import map_concurrently
from lendloom.sources.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    CLIENT_ID,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    Source,
    Tables,
)


@dataclass(frozen=True)
class FeatureTable:
    """Definition of a feature table with one row per non-null key."""

    name: str
    key: str
    sources: tuple[Source, ...]
    builder: Callable[..., DataFrame]
    features: tuple[str, ...]

    def build(self, tables: Tables) -> DataFrame:
        """Build the table from the source tables."""
        return self.builder(*(tables[source] for source in self.sources))


BUREAU_FEATURES = FeatureTable(
    "bureau_features",
    key=CLIENT_ID,
    sources=(BUREAU,),
    builder=build_bureau_features,
    features=(
        "bureau_total_loan_count",
        "bureau_active_loan_count",
        "bureau_closed_loan_count",
        "bureau_active_loan_ratio",
        "bureau_days_credit_most_recent",
        "bureau_days_credit_oldest",
        "bureau_days_credit_span",
        "bureau_overdue_loan_ratio",
        "bureau_active_amt_credit_sum_debt_sum",
        "bureau_active_amt_credit_sum_sum",
        "bureau_active_debt_ratio",
        "bureau_active_amt_credit_max_overdue_max",
        "bureau_recent_1y_loan_count",
    ),
)

LOAN_FEATURES = FeatureTable(
    "bureau_balance_features",
    key=LOAN_ID,
    sources=(BUREAU_BALANCE,),
    builder=build_loan_features,
    features=(
        "bureau_balance_record_count",
        "bureau_balance_oldest_month",
        "bureau_balance_most_recent_month",
        "bureau_balance_dpd_max",
        "bureau_balance_month_span",
        "bureau_balance_dpd_ratio",
        "bureau_balance_has_positive_dpd",
    ),
)

BUREAU_ROLLUP = FeatureTable(
    "bureau_rollup",
    key=CLIENT_ID,
    sources=(BUREAU, BUREAU_BALANCE),
    builder=build_bureau_rollup,
    features=(
        "sk_id_bureau_count",
        "bureau_balance_dpd_max_max",
        "bureau_balance_dpd_max_mean",
        "bureau_balance_dpd_ratio_mean",
        "bureau_balance_dpd_ratio_max",
        "bureau_balance_has_positive_dpd_sum",
        "bureau_balance_has_positive_dpd_mean",
        "bureau_balance_month_span_mean",
        "bureau_balance_month_span_max",
        "bureau_days_credit_most_recent_max",
        "bureau_days_credit_most_recent_min",
        "bureau_balance_oldest_month_max",
        "bureau_balance_oldest_month_min",
        "bureau_balance_most_recent_month_max",
        "bureau_balance_most_recent_month_min",
        "bureau_balance_dpd_ratio_weighted_mean",
        "has_recent_dpd",
    ),
)

PREVIOUS_APPLICATION_FEATURES = FeatureTable(
    "previous_application_features",
    key=CLIENT_ID,
    sources=(PREVIOUS_APPLICATION,),
    builder=build_previous_application_features,
    features=(
        "prev_app_count",
        "prev_approved_count",
        "prev_refused_count",
        "prev_days_decision_most_recent",
        "prev_days_decision_oldest",
        "prev_last_1y_app_count",
        "prev_amt_credit_mean",
        "prev_amt_credit_max",
        "prev_amt_application_mean",
        "prev_amt_annuity_mean",
        "prev_cnt_payment_mean",
        "prev_cnt_payment_max",
        "prev_credit_to_application_ratio_mean",
        "prev_credit_minus_application_mean",
        "prev_approval_ratio",
        "prev_refused_ratio",
        "prev_has_refused_flag",
        "prev_days_decision_span",
    ),
)

POS_CASH_FEATURES = FeatureTable(
    "pos_cash_features",
    key=CLIENT_ID,
    sources=(POS_CASH_BALANCE,),
    builder=build_pos_cash_features,
    features=(
        "pos_record_count",
        "pos_months_oldest",
        "pos_months_most_recent",
        "pos_dpd_max",
        "pos_dpd_mean",
        "pos_dpd_def_max",
        "pos_installment_progress_mean",
        "pos_month_span",
        "pos_dpd_ratio",
        "pos_dpd_def_ratio",
        "pos_recent_1y_dpd_ratio",
        "pos_has_dpd_flag",
    ),
)

INSTALLMENTS_FEATURES = FeatureTable(
    "installments_features",
    key=CLIENT_ID,
    sources=(INSTALLMENTS_PAYMENTS,),
    builder=build_installments_features,
    features=(
        "inst_dpd_mean",
        "inst_dpd_max",
        "inst_late_ratio",
        "inst_dpd_30_ratio",
        "inst_payment_ratio_mean",
        "inst_payment_ratio_min",
        "inst_low_payment_ratio",
        "inst_recent_dpd_mean_90d",
        "inst_recent_late_ratio_90d",
        "inst_dpd_trend",
    ),
)

FEATURE_TABLES = (
    BUREAU_FEATURES,
    LOAN_FEATURES,
    BUREAU_ROLLUP,
    PREVIOUS_APPLICATION_FEATURES,
    POS_CASH_FEATURES,
    INSTALLMENTS_FEATURES,
)

# The five client-level feature tables and their 70 features, in matrix column order.
CLIENT_FEATURE_TABLES = tuple(
    table for table in FEATURE_TABLES if table.key == CLIENT_ID
)
FEATURES = tuple(
    feature for table in CLIENT_FEATURE_TABLES for feature in table.features
)


def build_tables(
    definitions: Iterable[FeatureTable], tables: Tables
) -> list[DataFrame]:
    """Build feature tables concurrently to speed up analysis of their wide query plans."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda definition: definition.build(tables), definitions
    )


def get_feature_table(name: str) -> FeatureTable:
    """Look up a feature table definition by name."""
    tables_by_name = {table.name: table for table in FEATURE_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"Unknown feature table {name!r}; choose from {list(tables_by_name)}"
        )
    return tables_by_name[name]
