"""Test that streaming jobs match batch results regardless of batching, arrival order or restarts."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendloom.features.catalog import FEATURES
from lendloom.sources.store import Table
from lendloom.sources.tables import read_table
from lendloom.streaming.applications import (
    stream_application_features,
    stream_application_windows,
)
from lendloom.streaming.bureau import (
    stream_application_bureau_match,
    stream_latest_loan_status,
)
from lendloom.streaming.csv_ingest import stream_csv_ingest
from lendloom.streaming.payments import (
    stream_delinquency_alerts,
    stream_installments_features,
)
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_rows,
    run_reference_sql,
    stopped_at_write,
    write_csv_files,
    write_tables,
)


def backdate(path: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def write_landing_file(
    input_dir: Path, name: str, rows: list[tuple], subdir: str = ""
) -> None:
    """Write a Parquet file to a source's landing directory, backdated 30 days per existing file."""
    landing_dir = input_dir / f"{name}.parquet"
    file_index = len(list(landing_dir.rglob("*.parquet")))
    path = landing_dir / subdir / f"{file_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    backdate(path, 30 * file_index)


def test_stream_starts_with_empty_landing_directory(spark, tmp_path, out):
    input_dir = tmp_path / "in"
    (input_dir / "application.parquet").mkdir(parents=True)
    empty_df = stream_application_windows(spark, str(input_dir), out)
    write_landing_file(
        input_dir, "application", generate_edge_case_rows()["application"]
    )
    expected = run_reference_sql("stream_application_windows", input_dir)
    assert_same_rows(empty_df, expected.slice(0, 0))
    assert_same_rows(stream_application_windows(spark, str(input_dir), out), expected)


@pytest.mark.parametrize("finished", [False, True], ids=["half_written", "written"])
def test_mid_batch_restart_does_not_double_count(spark, awkward_dir, out, finished):
    name = "stream_installments_features"
    with stopped_at_write(name, number=2, finished=finished):
        stream_installments_features(spark, awkward_dir, out)
    features = stream_installments_features(spark, awkward_dir, out)
    assert_same_rows(features, run_reference_sql(name, awkward_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, awkward_dir, out):
    lines = [
        line
        for line in generate_edge_case_rows()["csv_lines"]
        if line[0].startswith("pos_cash")
    ]
    initial_lines = [line for line in lines if "part 2" not in line[0]]
    input_dir = write_csv_files(tmp_path / "in", initial_lines)
    name = "ingested_pos_cash_balance"
    with stopped_at_write(f"{name}_quarantine", number=2):
        stream_csv_ingest(spark, input_dir, out)
    write_csv_files(
        tmp_path / "in", [line for line in lines if line not in initial_lines]
    )
    for late_file in tmp_path.glob("in/*/*part 2*"):
        backdate(late_file, 30)
    ingested_df = stream_csv_ingest(spark, input_dir, out)
    assert_same_rows(ingested_df, run_reference_sql("stream_csv_ingest", awkward_dir))
    rejected_df = read_table(spark, out, f"{name}_rejected_files").select(
        "file_name", "reason"
    )
    assert_rows(rejected_df, [("pos_cash_balance/lower_case.csv", "missing_columns")])
    reason_counts = (
        read_table(spark, out, f"{name}_quarantine").groupBy("reason").count()
    )
    assert_rows(reason_counts, [("invalid_quoting", 9), ("too_many_fields", 3)])


@pytest.mark.parametrize("subfolder", ["day={}", "2025/{}"])
def test_subfolders_are_streamed_in_place(spark, tmp_path, awkward_dir, out, subfolder):
    rows = generate_edge_case_rows()["application"]
    input_dir = tmp_path / "in"
    for batch in (0, 1):
        write_landing_file(
            input_dir, "application", rows[batch::2], subfolder.format(batch)
        )
        windows = stream_application_windows(spark, str(input_dir), out)
    assert_same_rows(
        windows, run_reference_sql("stream_application_windows", awkward_dir)
    )
    assert not list(Path(out).glob("*replayed*"))


def test_replay_accepts_added_rows_and_rejects_removed_rows(spark, tmp_path, out):
    rows = generate_edge_case_rows()["installments_payments"]
    for contents in (rows[::2], rows + rows[:9]):
        input_dir = write_tables(tmp_path / "in", installments_payments=contents)
        features = stream_installments_features(spark, input_dir, out, batches=1)
        assert_same_rows(
            features, run_reference_sql("stream_installments_features", input_dir)
        )
    write_tables(tmp_path / "in", installments_payments=rows)
    with pytest.raises(ValueError, match="lost rows"):
        stream_installments_features(spark, input_dir, out)


def test_new_files_in_csv_lines_table_are_ingested(spark, tmp_path, out):
    lines = generate_edge_case_rows()["csv_lines"]
    for contents in ([line for line in lines if "part 2" not in line[0]], lines):
        input_dir = write_tables(tmp_path / "in", csv_lines=contents)
        ingested_df = stream_csv_ingest(spark, input_dir, out, batches=1)
    assert_same_rows(ingested_df, run_reference_sql("stream_csv_ingest", input_dir))


def test_late_arriving_bureau_reports_are_matched(spark, tmp_path, out):
    def make_application(client_id, decided_at):
        return client_id, 0, None, None, None, None, None, None, decided_at

    def make_report(client_id, loan_id, received_at):
        return client_id, loan_id, "Active", -1, 1, 1, 0, None, received_at

    january, june, july = (datetime(2025, month, 1) for month in (1, 6, 7))
    input_dir = tmp_path / "in"
    day_before = january - timedelta(hours=24)
    write_landing_file(
        input_dir,
        "application",
        [make_application(*row) for row in enumerate([january, june, july], 1)],
    )
    for reports in [make_report(3, 30, july)], [
        *[make_report(1, 10, day_before)] * 2,
        make_report(3, 31, july),
    ]:
        write_landing_file(input_dir, "bureau", reports)
        matches = stream_application_bureau_match(spark, str(input_dir), out)
    expected = [(1, 10), (1, 10), (2, None), (3, 30), (3, 31)]
    assert_rows(matches.select("sk_id_curr", "sk_id_bureau"), expected)
    assert not list(Path(out).glob("*_checkpoint/state"))
