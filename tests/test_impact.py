"""Tests for the impact reports, with a pandas helper to diff two reference SQL feature matrices."""

import math

import pytest

from lendloom.reports.impact import feature_leakage_impact, resent_row_impact


def compute_differences(baseline, cleaned) -> list[tuple]:
    join_keys = ["sk_id_curr", "feature"]
    joined_df = baseline.to_pandas().merge(
        cleaned.select([*join_keys, "value"]).to_pandas(), on=join_keys
    )
    rows = []
    for feature, group in joined_df.groupby("feature"):
        abs_diff = (group.value_x - group.value_y).abs()
        changed = abs_diff > 1e-9 * (1 + group.value_x.abs())
        changed |= group.value_x.isna() != group.value_y.isna()
        means = abs_diff[changed].mean(), *(
            changed[group.target == label].mean() for label in (0, 1)
        )
        metrics = [None if math.isnan(mean) else mean for mean in means]
        rows.append((feature, len(group), int(changed.sum()), *metrics))
    return rows


@pytest.mark.parametrize("job", [feature_leakage_impact, resent_row_impact])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
