"""Tests for point-in-time correctness: future data must not leak into features or scores."""

from datetime import datetime

from pyspark.sql import functions as F

from lendloom.features.point_in_time import build_point_in_time_matrix
from lendloom.features.snapshots import (
    build_installment_snapshots,
    build_rollup_snapshots,
)
from lendloom.models.scoring import default_risk_scores
from lendloom.sources.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    HISTORY_SOURCES,
    INSTALLMENTS_PAYMENTS,
)
from lendloom.sources.tables import read_source, read_sources
from tests.awkward_tables import generate_edge_case_rows
from tests.support import assert_same_rows, write_tables


def test_point_in_time_matrix_ignores_rows_received_after_decision(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_rows()
    extra_rows = generate_edge_case_rows(seed=1)
    for source in HISTORY_SOURCES:
        tables[source.name] += [
            (*row[:-1], datetime(2030, 1, 1)) for row in extra_rows[source.name]
        ]
    before_df, after_df = (
        build_point_in_time_matrix(read_sources(spark, input_dir))
        for input_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after_df, before_df)


def test_installment_snapshot_ignores_future_payments_and_other_cutoffs(
    spark, awkward_dir
):
    payments = read_source(spark, awkward_dir, INSTALLMENTS_PAYMENTS)
    payments = INSTALLMENTS_PAYMENTS.conform(payments)
    modified_payments = payments.where("days_instalment <= -90").withColumn(
        "amt_payment", F.expr("if(days_entry_payment > -90, 12345, amt_payment)")
    )
    multi_cutoff_df = build_installment_snapshots(payments, [0, -90, -91, -400])
    single_cutoff_df = build_installment_snapshots(modified_payments, [-90])
    assert_same_rows(single_cutoff_df, multi_cutoff_df.where("cutoff_day = -90"))


def test_rollup_snapshot_ignores_future_credits_and_balances(spark, awkward_dir):
    credits, balances = read_sources(
        spark, awkward_dir, BUREAU, BUREAU_BALANCE
    ).values()
    inputs_at_cutoff = credits.where("days_credit <= -180"), balances.where(
        "months_balance <= -6"
    )
    snapshots = build_rollup_snapshots(credits, balances, [0, -6])
    assert_same_rows(
        build_rollup_snapshots(*inputs_at_cutoff, [-6]),
        snapshots.where("cutoff_month = -6"),
    )


def test_holdout_labels_do_not_affect_scores(spark, awkward_dir, tmp_path):
    def flip_holdout_label(client_id, target, *rest):
        is_holdout = rest[-1] is None or rest[-1] >= datetime(2025, 5, 1)
        return (
            client_id,
            1 - target if is_holdout and target in (0, 1) else target,
            *rest,
        )

    tables = generate_edge_case_rows()
    tables["application"] = [flip_holdout_label(*row) for row in tables["application"]]
    before_df, after_df = (
        default_risk_scores(spark, input_dir).drop("target")
        for input_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after_df, before_df)
