"""Tests for output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendloom.operators.reshape import create_local_frame
from lendloom.scratch import materialize, materialize_step, shared_folder
from lendloom.session import run_concurrently
from lendloom.sources import store
from lendloom.sources.store import KeyedTable, SnapshotTable, Table, publish
from lendloom.sources.tables import read_table
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_frame(spark, pairs, "key int, value string")


def test_replace_preserves_existing_readers_and_unrelated_files(spark, out, rows):
    table = Table(spark, out, "t")
    original_df = table.replace(rows((1, "a")))
    unrelated_file = Path(out, "t", "notes.txt")
    unrelated_file.write_text("kept")
    table.replace(rows((2, "b")))
    assert_rows(Table(spark, out, "t").read(), [(2, "b")])
    assert_rows(original_df, [(1, "a")])
    assert unrelated_file.exists()
    assert [Path(commit_dir).name for commit_dir in table.superseded()] == [
        "000001-replace"
    ]


def test_failed_write_is_not_visible_to_readers(spark, out, rows):
    table = Table(spark, out, "t")
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS key")
        )
    assert_rows(Table(spark, out, "t").read(), [(1, "a")])
    assert_rows(table.replace(rows((3, "c"))), [(3, "c")])


def test_append_is_idempotent_per_label(spark, out, rows):
    table = Table(spark, out, "t")
    for label, key in [("first", 1), ("second", 2), ("first", 1)]:
        table.append(rows((key, "a")), label)
    assert_rows(table.read(), [(1, "a"), (2, "a")])


def test_read_raises_for_missing_table(spark, out):
    with pytest.raises(FileNotFoundError):
        Table(spark, out, "t").read()


def test_replace_rejects_path_traversal_in_label(spark, out, rows):
    with pytest.raises(ValueError, match="label"):
        Table(spark, out, "t").replace(rows(), "../elsewhere")


@pytest.mark.parametrize("compaction_after", [1, 32])
def test_upsert_updates_deletes_and_reinserts_keys(
    spark, out, rows, monkeypatch, compaction_after
):
    monkeypatch.setattr(store, "UPSERTS_BEFORE_COMPACTION", compaction_after)
    table = KeyedTable(spark, out, "t", "key")
    table.replace(rows((1, "a"), (1, "again"), (2, "b"), (3, "c"), (None, "no key")))
    table.upsert(
        rows((1, "new"), (2, None), (3, None), (4, "d")), delete_where=F.isnull("value")
    )
    table.upsert(rows((3, "back"), (4, "newer")), "last")
    table.upsert(rows((4, "ignored")), "last")
    assert_rows(
        KeyedTable(spark, out, "t", "key").read(),
        [(1, "new"), (3, "back"), (4, "newer"), (None, "no key")],
    )
    assert table.read(with_deletions=True).where("key = 2").count() == 1
    assert bool(table.superseded()) == (compaction_after == 1)


def test_snapshots_are_replaced_independently(spark, out, rows):
    table = SnapshotTable(spark, out, "t", "key")
    table.replace_snapshots(rows((0, "a"), (-6, "b"), (-12, "c")), [0, -6, -12])
    table.replace_snapshots(rows((-6, "new")), [-6])
    table.replace_snapshots(rows(), [-12])
    reopened = SnapshotTable(spark, out, "t", "key")
    assert reopened.cutoffs() == {0, -6, -12}
    assert_rows(reopened.read(), [(0, "a"), (-6, "new")])


def test_read_table_resolves_keyed_and_snapshot_tables_by_name(spark, out, rows):
    keyed = KeyedTable(spark, out, "k", "key")
    snapshots = SnapshotTable(spark, out, "s", "key")
    keyed.replace(rows((1, "a"), (2, "b")))
    snapshots.replace_snapshots(rows((1, "a"), (2, "b")), [1, 2])
    keyed.upsert(rows((2, "new")))
    snapshots.replace_snapshots(rows((2, "new")), [2])
    for name in "ks":
        assert_rows(read_table(spark, out, name), [(1, "a"), (2, "new")])


def test_publish_logs_row_and_column_counts(out, rows, caplog):
    with caplog.at_level("INFO", logger="lendloom"):
        publish(rows((1, "a"), (2, "b"), (3, "c")), out, "t")
    assert "3 rows, 2 columns" in caplog.text


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_session("yarn", {"spark.checkpoint.dir": "hdfs:/w"}))
        == "hdfs:/w"
    )
    assert Path(shared_folder(make_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn", {}))


def test_publish_records_table_size_and_updates_current_path(spark, out, rows):
    for pairs in [(1, "old")], [(2, "b"), (3, "c")]:
        publish(rows(*pairs), out, "t")
    metadata = Table(spark, out, "t").commits()[-1].record(spark)
    assert (metadata["rows"], metadata["columns"]) == (2, 2)
    assert_rows(spark.read.parquet(store.get_current_path(spark, out, "t")), pairs)


def test_materialize_step_deletes_only_its_own_scratch_files(spark, rows):
    existing_df = materialize(rows((1, "a")))
    scratch_files = []

    def run_step():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(rows((2, "b")))
        )
        scratch_files.extend(intermediate_df.inputFiles())
        return existing_df.union(intermediate_df)

    assert_rows(materialize_step(spark, run_step), [(1, "a"), (2, "b")])
    assert_rows(existing_df, [(1, "a")])
    assert scratch_files and not any(
        Path(x.removeprefix("file:")).exists() for x in scratch_files
    )
