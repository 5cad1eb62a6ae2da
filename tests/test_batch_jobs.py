"""Tests for batch job output, reruns, failure recovery and incremental loads."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendloom.features.catalog import FEATURES
from lendloom.models.scoring import default_risk_scores
from lendloom.operators.columns import MissingColumnsError
from lendloom.operators.joins import filter_by_keys
from lendloom.plans.backfills import bureau_rollup_backfill, installments_backfill
from lendloom.plans.build_run import feature_build_run
from lendloom.plans.corrections import (
    CreditTable,
    bureau_corrections_merge,
    bureau_features_refresh,
)
from lendloom.plans.narrowing import narrow_types
from lendloom.plans.rollup_refresh import bureau_rollup_refresh
from lendloom.reports.inspection import (
    client_feature_card,
    client_lookup,
    payment_ledger,
)
from lendloom.reports.screening import feature_target_screening
from lendloom.sources.store import Table
from lendloom.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    stopped_at_write,
    write_tables,
)


def get_commit_labels(spark, directory, table_name):
    return [commit.label for commit in Table(spark, directory, table_name).commits()]


def test_payment_ledger_is_sorted(spark, awkward_dir):
    ledger = payment_ledger(spark, awkward_dir).toPandas()
    assert ledger.equals(
        ledger.sort_values(["sk_id_curr", "days_instalment", "sk_id_prev"])
    )


def test_build_run_writes_nothing_if_any_source_lacks_columns(spark, tmp_path, out):
    input_dir = write_tables(tmp_path / "in", **generate_edge_case_rows())
    for name, column in [
        ("bureau", "days_credit"),
        ("installments_payments", "sk_id_prev"),
    ]:
        pq.write_table(
            make_arrow_table(name, []).drop_columns(column),
            f"{input_dir}/{name}.parquet",
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        feature_build_run(spark, input_dir, out)
    assert exc_info.value.missing == {
        "bureau": ["days_credit"],
        "installments_payments": ["sk_id_prev"],
    }
    assert not Path(out).exists()


def test_interrupted_backfill_resumes_with_missing_snapshots(spark, awkward_dir, out):
    with stopped_at_write("installments_backfill", number=2):
        installments_backfill(spark, awkward_dir, out, cutoffs_per_pass=5)
    snapshots = installments_backfill(spark, awkward_dir, out)
    assert_same_rows(snapshots, run_reference_sql("installments_backfill", awkward_dir))
    commit_labels = get_commit_labels(spark, out, "installments_backfill")
    assert [len(label.split("_")) for label in commit_labels] == [5, 7]


@pytest.mark.parametrize("key", ["sk_id_bureau", "sk_id_curr"])
def test_credit_point_lookup_avoids_full_scan(spark, medium_dir, out, as_if_large, key):
    credits = CreditTable(spark, out, "credits")
    credits.start_from(read_table(spark, medium_dir, "bureau"))
    rarest_key_df = (
        credits.read().groupBy(key).count().orderBy("count", F.xxhash64(key)).limit(1)
    )
    matched_df = filter_by_keys(credits.read(), rarest_key_df, key)
    assert len(matched_df.collect()) == 1
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < credits.read().count() / 3
