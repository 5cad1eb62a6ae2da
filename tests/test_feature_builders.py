"""Tests for the feature builders against hand-calculated expected values."""

import pytest

from lendloom.features import bureau, catalog
from lendloom.features.installments import build_installments_features
from lendloom.features.pos_cash import build_pos_cash_features
from lendloom.features.previous_applications import build_previous_application_features
from lendloom.operators.columns import MissingColumnsError
from lendloom.sources.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)
from lendloom.sources.tables import read_sources
from tests.support import NAN, assert_rows, assert_same_rows, make_source_frame


@pytest.fixture
def credits(spark):
    rows = [
        (1, 10, "Active", -3, 1000, 250, NAN),
        (1, 11, "Closed", -365, 500, 0, 40),
        (1, 12, "Sold", -364, 700, 700, 0),
        (2, 20, "Active", -30, 0, 80, 15),
        (2, 20, "Active", -30, 0, 80, 15),
        (3, 30, "Closed", None, 200, None, None),
        (4, 40, "Active", -4, 400, None, 0),
        (None, 50, "Active", -1, 1, 1, 1),
    ]
    return make_source_frame(spark, BUREAU, rows)


@pytest.fixture
def balances(spark):
    rows = [
        (10, 0, "C"),
        (10, -1, "X"),
        (11, -12, "0"),
        (11, -11, "2.0"),
        (11, -10, " 1"),
        (11, -9, "1d"),
        (20, -1, "1"),
        (20, None, "1"),
        (40, -2, "1"),
        (40, 0, "NaN"),
        (99, 0, "5"),
    ]
    return make_source_frame(spark, BUREAU_BALANCE, rows)


@pytest.fixture
def contract_months(spark):
    rows = [
        (1, -1, 0, 0, 10, 2),
        (1, -24, 30, 5, 10, 8),
        (1, -365, 6, 0, 0, 0),
        (1, -2, NAN, 0, None, 3),
        (2, -3, 0, 0, 4, 6),
    ]
    return make_source_frame(spark, POS_CASH_BALANCE, rows)


def test_bureau_features(credits):
    assert_rows(
        bureau.build_bureau_features(credits),
        [
            (1, 3, 1, 1, 0.5, -3, -365, 362, 1 / 3, 250, 1000, 0.25, 0, 2),
            (2, 1, 2, 0, 1, -30, -30, 0, 1, 160, 0, 0, 15, 1),
            (3, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (4, 1, 1, 0, 1, -4, -4, 0, 0, 0, 400, 0, 0, 1),
        ],
    )


def test_loan_features(balances):
    assert_rows(
        bureau.build_loan_features(balances),
        [
            (10, 2, -1, 0, 0, 1, 0, 0),
            (11, 4, -12, -9, 2, 3, 0.5, 1),
            (20, 1, -1, -1, 1, 0, 2, 1),
            (40, 2, -2, 0, 1, 2, 0.5, 1),
            (99, 1, 0, 0, 5, 0, 1, 1),
        ],
    )


def test_bureau_rollup(credits, balances):
    assert_rows(
        bureau.build_bureau_rollup(credits, balances),
        [
            (1, 3, 2, 1, 0.25, 0.5, 1, 0.5, 2, 3, -3, -3, -1, -12, 0, -9, 0.375, 1),
            (2, 2, 1, 1, 2, 2, 2, 1, 0, 0, -30, -30, -1, -1, -1, -1, None, 0),
            (3, 1, *[None] * 4, 0, *[None] * 3, 0, 0, *[None] * 5, 0),
            (4, 1, 1, 1, 0.5, 0.5, 1, 1, 2, 2, -4, -4, -2, -2, 0, 0, 0.5, 0),
        ],
    )


def test_rollup_matches_aggregation_of_loan_level_table(credits, balances):
    loans = bureau.build_loan_level(
        credits,
        bureau.build_loan_features(balances),
        bureau.build_bureau_features(credits),
    )
    assert loans.count() == credits.count()
    assert_same_rows(
        bureau.build_client_bureau_features(loans),
        bureau.build_bureau_rollup(credits, balances),
    )


def test_recent_dpd_requires_same_loan_to_be_recent_and_delinquent(credits, balances):
    loans = bureau.join_credit_history(credits, bureau.build_loan_features(balances))

    def build_flags(**kwargs):
        features = bureau.build_client_bureau_features(loans, **kwargs)
        return features.select("sk_id_curr", "has_recent_dpd")

    assert_rows(build_flags(), [(1, 0), (2, 0), (3, 0), (4, 0)])
    assert_rows(build_flags(period=4), [(1, 0), (2, 0), (3, 0), (4, 1)])
    assert_rows(
        build_flags(recency="bureau_balance_most_recent_month"),
        [(1, 0), (2, 1), (3, 0), (4, 1)],
    )


def test_previous_application_features(spark):
    rows = [
        (1, 100, "Approved", -364, 1000, 800, 100, 12),
        (1, 101, "Refused", -365, 0, 400, None, None),
        (1, 102, "Canceled", -900, 500, NAN, 50, 6),
        (2, 200, "Approved", -10, 100, 150, None, None),
        (2, 200, "Approved", -10, 100, 150, None, None),
    ]
    third = 1 / 3
    assert_rows(
        build_previous_application_features(
            make_source_frame(spark, PREVIOUS_APPLICATION, rows)
        ),
        [
            (1, 3, 1, 1, -364, -900, 1, 600, 800, 500, 75, 9, 12)
            + (0.8 / 3, 100, third, third, 1, 536),
            (2, 1, 2, 0, -10, -10, 2, 150, 150, 100, 0, 0, 0, 1.5, 50, 2, 0, 0, 0),
        ],
    )


def test_pos_cash_features(contract_months):
    assert_rows(
        build_pos_cash_features(contract_months),
        [
            (1, 4, -365, -1, 30, 12, 5, 0.25, 364, 0.5, 0.25, 0.25, 1),
            (2, 1, -3, -3, 0, 0, 0, -0.5, 0, 0, 0, 0, 0),
        ],
    )


def test_pos_cash_lookback_window_is_configurable(contract_months):
    features = build_pos_cash_features(contract_months, recent_months=12)
    assert_rows(features.select("pos_recent_1y_dpd_ratio"), [(0,), (0,)])


def test_installments_features(spark):
    rows = [
        (1, 100, -120, -125, 100, 100),
        (1, 100, -90, -60, 100, 50),
        (1, 100, -60, 0, 0, 10),
        (1, 100, -30, None, 100, None),
        (2, 200, -200, -169, 100, -5),
        (3, 300, -10, -8, 100, 100),
        (3, 300, -10, -6, 100, 100),
        (4, 400, -5, NAN, 100, NAN),
        (5, 500, -20, -10, 100, 100),
        (5, 500, -20, -10, 100, 100),
        (5, 500, -5, None, 100, None),
    ]
    assert_rows(
        build_installments_features(
            make_source_frame(spark, INSTALLMENTS_PAYMENTS, rows)
        ),
        [
            (1, 30, 60, 0.5, 0.25, 0.75, 0.5, 0.25, 45, 2 / 3, 1),
            (2, 31, 31, 1, 1, 0, 0, 1, 0, 0, 0),
            (3, 3, 4, 1, 0, 1, 1, 0, 3, 1, 0),
            (4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (5, 10, 10, 2 / 3, 0, 1, 1, 0, 10, 2 / 3, 0),
        ],
    )


def test_dpd_trend_is_zero_for_single_due_date_regardless_of_partitioning(spark):
    rows = [
        (1, 1, -0.1, payment_day, 1, 1)
        for payment_day in [*range(29), None, None, None]
    ]
    payments = make_source_frame(spark, INSTALLMENTS_PAYMENTS, rows)
    for num_partitions in (1, 3, 11):
        features = build_installments_features(payments.repartition(num_partitions))
        assert features.first().inst_dpd_trend == 0


def test_uppercase_columns_and_numeric_strings_produce_same_features(credits):
    string_df = credits.selectExpr(
        *(f"string({name}) AS {name.upper()}" for name in credits.columns)
    )
    assert_same_rows(
        bureau.build_bureau_features(string_df), bureau.build_bureau_features(credits)
    )


def test_narrow_integers_do_not_overflow(spark):
    tinyint_df = spark.sql("VALUES (1Y, -120Y, 0Y), (1Y, 120Y, 2Y)").toDF(
        *BUREAU_BALANCE.required
    )
    assert_rows(
        bureau.build_loan_features(tinyint_df), [(1, 2, -120, 120, 2, 240, 0.5, 1)]
    )


def test_missing_columns_are_listed_in_sorted_order(credits):
    with pytest.raises(
        MissingColumnsError, match="amt_credit_sum, days_credit, sk_id_bureau$"
    ):
        bureau.build_bureau_features(
            credits.drop("sk_id_bureau", "days_credit", "amt_credit_sum")
        )


@pytest.mark.parametrize("table", catalog.FEATURE_TABLES, ids=lambda table: table.name)
def test_feature_table_matches_catalog(spark, awkward_dir, table):
    features = table.build(read_sources(spark, awkward_dir, *table.sources)).toPandas()
    assert list(features) == [table.key, *table.features]
    assert features[table.key].is_unique and features[table.key].notna().all()
    assert table is catalog.BUREAU_ROLLUP or features.notna().all(axis=None)
