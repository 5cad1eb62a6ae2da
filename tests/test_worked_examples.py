"""Test portfolio jobs and audits against hand-calculated results on small inputs."""

from datetime import datetime
from pathlib import Path

from lendloom.jobs import JOBS
from tests.support import TABLE_SCHEMAS, NAN, assert_rows, write_tables

EARLY, DECIDED, LATE = (datetime(2025, 3, day) for day in (1, 2, 3))

PAYMENT_COLUMNS = "sk_id_prev num_instalment_number days_instalment days_entry_payment"


def write_example_tables(input_dir: Path, **tables: tuple) -> str:
    """Write all source tables from (column names, *rows) tuples, leaving omitted tables empty.

    Omitted columns default to null, except sk_id_curr (1) and received_at (EARLY).
    """
    rows_by_table = dict.fromkeys(TABLE_SCHEMAS, [])
    for name, (columns, *rows) in tables.items():
        schema_columns = [field.split()[0] for field in TABLE_SCHEMAS[name].split(", ")]
        defaults = {"sk_id_curr": 1, "received_at": EARLY}
        records = (
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        )
        rows_by_table[name] = [
            [row.get(column) for column in schema_columns] for row in records
        ]
    return write_tables(input_dir, **rows_by_table)


def test_settlement_sums_partial_payments_and_stays_settled_after_reversal(
    spark, tmp_path
):
    payments = (
        f"{PAYMENT_COLUMNS} amt_instalment amt_payment received_at",
        (7, 1, -60, -62, 100, 40, EARLY),
        (7, 1, -60, -62, 100, 40, LATE),
        (7, 1, -60, -55, 100, 59.996, EARLY),
        (7, 1, -60, -50, 100, -30, EARLY),
        (7, 2, -30, -31, 100, 100, EARLY),
        (7, 2, -30, -31, 100, -100, EARLY),
        (7, 3, -5, NAN, 100, None, EARLY),
        (7, 4, -2, -9, 100, 100, EARLY),
        (7, None, -1, -1, 100, 100, EARLY),
    )
    input_dir = write_example_tables(tmp_path, installments_payments=payments)
    assert_rows(
        JOBS["installment_settlement"](spark, input_dir),
        [
            (1, 7, 1, -60, 100, 3, 69.996, -55, 5),
            (1, 7, 2, -30, 100, 2, 0, None, None),
            (1, 7, 3, -5, 100, 0, 0, None, None),
            (1, 7, 4, -2, 100, 1, 100, -9, 0),
        ],
    )


def test_delinquency_episodes_are_classified_as_cured_gap_or_open(spark, tmp_path):
    monthly_dpd = [
        (-9, 5),
        (-8, 0),
        (-8, 40),
        (-7, 0),
        (-6, 3),
        (-5, NAN),
        (-4.5, 9),
        (-4, 1),
        (-3, 2),
    ]
    balances = ("sk_id_prev months_balance sk_dpd", *((7, *row) for row in monthly_dpd))
    assert_rows(
        JOBS["delinquency_episodes"](
            spark, write_example_tables(tmp_path, pos_cash_balance=balances)
        ),
        [
            (1, 7, 1, -9, -8, 2, 40, "cured"),
            (1, 7, 2, -6, -6, 1, 3, "gap"),
            (1, 7, 3, -4, -3, 2, 2, "open"),
        ],
    )


def test_roll_rates_use_latest_report_and_skip_gaps(spark, tmp_path):
    balances = (
        "sk_id_bureau months_balance status received_at",
        *[
            (1, -4, "0", EARLY),
            (1, -3, "5", EARLY),
            (1, -3, "0", LATE),
            (1, -2, " 1", EARLY),
        ],
        *[(1, 0, "C", EARLY), (2, -2, "0", EARLY), (2, -1, "1.0", EARLY)],
        *[(2, 0, "C", EARLY), (2, 0, None, EARLY)],
    )
    assert_rows(
        JOBS["status_roll_rates"](
            spark, write_example_tables(tmp_path, bureau_balance=balances)
        ),
        [("0", "0", 1, 1 / 3), ("0", "1", 2, 2 / 3), ("1", "X", 1, 1)],
    )


def test_vintage_curves_count_severe_delinquency_cumulatively(spark, tmp_path):
    contracts = (
        "sk_id_prev name_contract_status days_decision",
        *[(1, "Approved", -364), (2, "Approved", -10), (3, "Approved", 0)],
        *[(4, "Approved", -365), (5, "Refused", -10)],
    )
    payments = (
        PAYMENT_COLUMNS,
        *[(1, 1, -90, -59), (2, 1, -90, -60), (2, 2, -60, None), (2, 3, -40, -1)],
        *[(4, 1, -300, -300), (5, 1, -90, 0)],
    )
    input_dir = write_example_tables(
        tmp_path, previous_application=contracts, installments_payments=payments
    )
    latest_vintage = [
        (0, 1, 3, 2, 1, 1 / 3),
        (0, 2, 3, 1, 1, 1 / 3),
        (0, 3, 3, 1, 2, 2 / 3),
    ]
    assert_rows(
        JOBS["vintage_curves"](spark, input_dir), [*latest_vintage, (1, 1, 1, 1, 0, 0)]
    )


def test_timeline_counts_delinquent_months_over_rolling_year(spark, tmp_path):
    input_dir = write_example_tables(
        tmp_path,
        bureau=("sk_id_curr sk_id_bureau", (1, 10), (1, 10), (2, 10), (1, 11)),
        bureau_balance=(
            "sk_id_bureau months_balance status",
            (10, -12, "1"),
            (11, -12, "C"),
        ),
        pos_cash_balance=(
            "sk_id_prev months_balance sk_dpd",
            (7, -12, 4),
            (7, -1, 2),
            (7, 0, NAN),
        ),
    )
    assert_rows(
        JOBS["client_monthly_timeline"](spark, input_dir),
        [
            (1, -12, 2, 1, 1, 1, 1),
            (1, -1, 0, 0, 1, 1, 2),
            (1, 0, 0, 0, 1, 0, 1),
            (2, -12, 1, 1, 0, 0, 1),
        ],
    )


def test_exposure_sums_bureau_debt_remaining_installments_and_requested_credit(
    spark, tmp_path
):
    input_dir = write_example_tables(
        tmp_path,
        application=(
            "sk_id_curr amt_income_total amt_credit",
            (1, 500, 700),
            (2, 0, NAN),
        ),
        bureau=("credit_active amt_credit_sum_debt", ("Active", 150), ("Closed", 999)),
        previous_application=("sk_id_prev amt_annuity", (7, 40), (7, 50), (8, None)),
        pos_cash_balance=(
            "sk_id_prev months_balance cnt_instalment_future received_at",
            *[
                (7, -2, 9, EARLY),
                (7, -2, 3, LATE),
                (7, -1, None, EARLY),
                (8, -1, 5, EARLY),
            ],
        ),
    )
    expected = [(1, 150, 150, 1000, 2), (2, 0, 0, 0, None)]
    assert_rows(JOBS["client_total_exposure"](spark, input_dir), expected)


def test_bureau_context_excludes_credits_opened_after_decision(spark, tmp_path):
    decisions = [(7, -100), (7, -900), (8, -600), (9, NAN)]
    input_dir = write_example_tables(
        tmp_path,
        previous_application=("sk_id_prev days_decision", *decisions),
        bureau=(
            "days_credit amt_credit_sum",
            (-465, 10),
            (-464, None),
            (-130, 5),
            (-99, 1000),
        ),
    )
    expected = [(1, 7, -100, 3, 2, 15, 30), (1, 8, -600, 0, 0, 0, None)]
    assert_rows(JOBS["bureau_context_at_decision"](spark, input_dir), expected)


def test_audits_count_orphans_duplicates_and_leakage(spark, tmp_path):
    input_dir = write_example_tables(
        tmp_path,
        application=("sk_id_curr decided_at", (1, DECIDED), (2, None), (3, DECIDED)),
        bureau=(
            "sk_id_curr sk_id_bureau days_credit received_at",
            *[(1, 10, -5, DECIDED), (1, 10, -5, LATE), (2, 10, -5, LATE)],
            *[(9, 11, 1, EARLY), (None, None, 1, EARLY)],
        ),
        bureau_balance=(
            "sk_id_bureau months_balance status received_at",
            *[
                (10, 1, "0", LATE),
                (10, 1, "1", EARLY),
                (10, NAN, "0", EARLY),
                (12, 0, "0", LATE),
            ],
        ),
    )
    assert_rows(
        JOBS["key_integrity_audit"](spark, input_dir).where("child_rows > 0"),
        [
            ("bureau", "sk_id_curr", "application", 5, 1, 1, 1, 0, 1),
            ("bureau_balance", "sk_id_bureau", "bureau", 4, 0, 1, 1, 3, 1),
        ],
    )
    assert_rows(
        JOBS["repeated_key_audit"](spark, input_dir).where("row_count > 0"),
        [("bureau", 5, 1, 2, 1, 1, 1), ("bureau_balance", 4, 1, 2, 1, 1, 0)],
    )
    assert_rows(
        JOBS["leakage_audit"](spark, input_dir),
        [
            (1, "bureau", 2, 0, 1, 1),
            (1, "bureau_balance", 3, 2, 1, 2),
            (2, "bureau_balance", 3, 2, 0, 2),
        ],
    )


def test_merged_trend_preserves_precision_for_fractional_days(spark, tmp_path):
    payments = (PAYMENT_COLUMNS, (7, 1, -2000.1, -2000.1), (7, 2, -2000.11, -1990.11))
    input_dir = write_example_tables(tmp_path, installments_payments=payments)
    snapshot = JOBS["installments_backfill"](spark, input_dir, cutoffs=[0])
    assert_rows(snapshot.select("inst_dpd_trend"), [(-1000,)])
