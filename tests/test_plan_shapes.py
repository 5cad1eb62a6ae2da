"""Regression tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lendloom.features import catalog
from lendloom.features.matrix import build_feature_matrix
from lendloom.jobs import JOBS
from lendloom.operators import skew
from lendloom.plans import feature_tables
from lendloom.plans.csv_loads import Delivery
from lendloom.portfolio import delinquency
from lendloom.session import session_settings
from lendloom.sources.deliveries import extract_file_headers
from lendloom.sources.schemas import BUREAU
from lendloom.sources.tables import read_deliveries, read_sources
from tests.support import NAN, assert_same_rows, run_reference_sql, write_tables

# Distinct counts need a second shuffle; everything else needs one.
EXPECTED_SHUFFLES = {
    catalog.BUREAU_FEATURES: 2,
    catalog.LOAN_FEATURES: 1,
    catalog.PREVIOUS_APPLICATION_FEATURES: 2,
    catalog.POS_CASH_FEATURES: 1,
    catalog.INSTALLMENTS_FEATURES: 1,
}

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def count_parquet_scans(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan_text, re.MULTILINE))


@pytest.mark.parametrize("table", EXPECTED_SHUFFLES, ids=lambda table: table.name)
def test_feature_builder_uses_pruned_scan_and_hash_aggregation(
    spark, small_dir, plan, table
):
    plan_text = plan(table.build(read_sources(spark, small_dir, *table.sources)))
    assert count_shuffles(plan_text) == EXPECTED_SHUFFLES[table]
    assert not re.search(
        "Join|Expand|Sort|Window|Python|ObjectHash|received_at", plan_text
    )
    assert f"IsNotNull({table.key})" in plan_text


def test_feature_matrix_joins_shuffle_only_applications(spark, small_dir, plan):
    tables = read_sources(spark, small_dir)
    feature_shuffles = sum(
        count_shuffles(plan(table.build(tables)))
        for table in catalog.CLIENT_FEATURE_TABLES
    )
    assert count_shuffles(plan(build_feature_matrix(tables))) == feature_shuffles + 1


def test_client_lookup_pushes_filters_down_to_every_scan(spark, small_dir, plan):
    plan_text = plan(JOBS["client_lookup"](spark, small_dir, 190334))
    pushed_filters = re.findall(r"PushedFilters: .*", plan_text)
    assert len(pushed_filters) == count_parquet_scans(plan_text) == 3
    assert all(
        re.search(r"EqualTo\(sk_id_curr,190334\)|In\(sk_id_bureau", line)
        for line in pushed_filters
    )


@pytest.mark.parametrize(
    "name, most_scans, most_shuffles",
    [
        ("bureau_rollup", 2, 3),
        ("loan_level_join", 3, 5),
        ("point_in_time_features", 11, 18),
        ("leakage_audit", 9, 13),
        ("client_lookup", 3, 4),
        ("client_monthly_timeline", 3, 5),
    ],
)
def test_joins_without_skew_avoid_redundant_scans_and_shuffles(
    spark, small_dir, plan, monkeypatch, name, most_scans, most_shuffles
):
    monkeypatch.setattr(feature_tables, "publish", lambda df, *_: df)
    plan_text = plan(JOBS[name](spark, small_dir))
    assert "_salt" not in plan_text
    assert (
        count_parquet_scans(plan_text) <= most_scans
        and count_shuffles(plan_text) <= most_shuffles
    )


@pytest.mark.parametrize("hot_rows", [50, 5000])
def test_settlement_partition_sizes_are_bounded(spark, tmp_path, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    payments = [(i, i, -30, -i % 40 - 40, 100, 100, 1, None) for i in range(3000)]
    payments += [(7, 7, -90, -day, 30, 1, 2, None) for day in range(60)]
    input_dir = write_tables(tmp_path, installments_payments=payments)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        settlement_df = JOBS["installment_settlement"](spark, input_dir)
        result = settlement_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert result["task"].to_pandas().value_counts().max() < 150
    assert_same_rows(
        result.drop_columns("task"),
        run_reference_sql("installment_settlement", input_dir),
    )


def test_repeated_key_audit_shuffles_each_table_once(spark, small_dir, plan):
    plan_text = plan(JOBS["repeated_key_audit"](spark, small_dir))
    assert plan_text.count("hashpartitioning") == count_parquet_scans(plan_text) == 5


@pytest.mark.parametrize("hot_rows", [20, 5000])
def test_timeline_handles_hot_null_and_duplicate_keys(
    spark, tmp_path, plan, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(delinquency, "HOT_CLIENT_ROWS", hot_rows)
    client_loans = [
        *((1, loan) for loan in range(30)),
        *((client, 0) for client in range(30)),
    ]
    client_loans += [(2, 5), (2, 5), (None, 5), (3, None), (4, 99)]
    months = [*range(-20, 1), -3, -2.5, NAN, None]
    statuses = ["0", "1", "C", None, "0", "X", "0"]
    dpd_values = [3, 0, NAN, None]
    bureau_months = [(loan, month) for loan in (*range(32), None) for month in months]
    pos_months = [
        (*ids, month)
        for ids in [(1, 7), (1, 8), (None, 9), (5, None)]
        for month in months
    ]
    pos_months += [(2, 7, -17), (2, 7, -17), (40, 6, -16), (40, 6, -5), (40, 6, -4)]
    input_dir = write_tables(
        tmp_path,
        bureau=[(*ids, *[None] * 7) for ids in client_loans],
        bureau_balance=[
            (*row, statuses[i % 7], None) for i, row in enumerate(bureau_months)
        ],
        pos_cash_balance=[
            (*row, dpd_values[i % 4], *[None] * 5) for i, row in enumerate(pos_months)
        ],
    )
    timeline = JOBS["client_monthly_timeline"](spark, input_dir)
    assert ("LeftAnti" in plan(timeline)) == (hot_rows == 20)
    assert_same_rows(timeline, run_reference_sql("client_monthly_timeline", input_dir))


def test_header_extraction_avoids_sort_aggregate(spark, small_dir, plan):
    plan_text = plan(extract_file_headers(read_deliveries(spark, small_dir)))
    assert (
        "SortAggregate" not in plan_text and "LessThanOrEqual(line_no,1)" in plan_text
    )


def test_csv_is_parsed_once_for_valid_and_quarantined_rows(spark, small_dir, plan):
    valid_df, quarantined_df = Delivery(spark, small_dir, [BUREAU]).parsed[BUREAU]
    assert set(valid_df.inputFiles()) == set(quarantined_df.inputFiles())
    for plan_text in map(plan, (valid_df, quarantined_df)):
        assert "csv_lines" not in plan_text and (
            count_parquet_scans(plan_text),
            count_shuffles(plan_text),
        ) == (1, 0)


@pytest.mark.parametrize(
    "name",
    [
        "bureau_context_at_decision",
        "client_monthly_timeline",
        "feature_correlation_matrix",
        "leakage_audit",
        "vintage_curves",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, small_dir, plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(JOBS[name](spark, small_dir)))
