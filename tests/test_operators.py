"""Test generic operators against brute-force results on small tables with ties, nulls and skew."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendloom.functions.arrays import to_double_array
from lendloom.operators.bootstrap import mean_with_bootstrap, mean_with_interval
from lendloom.operators.correlation import pairwise_correlations
from lendloom.operators.joins import (
    MAX_PUSHDOWN_KEYS,
    lookup_join,
    filter_by_keys,
    salted_join,
)
from lendloom.operators.matrices import sum_over_rows
from lendloom.operators.narrowing import downcast_numeric
from lendloom.operators.reshape import create_local_frame
from lendloom.operators.running import running_totals, totals_as_of
from lendloom.operators.separation import class_separation
from lendloom.operators.series import max_per_step
from lendloom.operators.skew import aggregate_with_skew_handling
from lendloom.session import session_settings
from tests import brute_force
from tests.support import NAN, assert_rows, assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows in 16 partitions: a third share one hot key and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, 9000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS value")
    salted_df = salted_join(skewed, lookup_df, "key", how, hot_rows=100)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_rows", [100, 9000])
def test_salted_join_uses_sort_merge_when_broadcast_is_disabled(
    spark, skewed, how, hot_rows
):
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS value")
    joined_df = salted_join(
        skewed, lookup_df, "key", how, hot_rows, may_broadcast=False
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(9000).selectExpr("id AS key", "id AS value")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = salted_join(skewed, lookup_df, "key", hot_rows=100)
        partition_stats = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("value")
        )
        assert max(row[1] for row in partition_stats.collect()) < 9000 / 8


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full")


def test_salted_join_distributes_hot_key_from_single_partition(spark, as_if_large):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(df, spark.range(9000).toDF("key"), "key", hot_rows=100)
        partition_stats = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(row[1] for row in partition_stats.collect()) < 9000 / 8


def test_lookup_join_salts_only_when_skewed_and_too_large_to_broadcast(spark):
    def is_salted(df, lookup_df):
        return (
            "_salt" in lookup_join(df, lookup_df, "id")._jdf.queryExecution().toString()
        )

    small_lookup_df = spark.range(10)
    large_lookup_df = spark.range(10**12)
    uniform_df = spark.range(1_000_000)
    skewed_df = uniform_df.selectExpr("id % 2 AS id")
    assert not is_salted(skewed_df, small_lookup_df) and not is_salted(
        uniform_df, large_lookup_df
    )
    assert is_salted(skewed_df, large_lookup_df)


@pytest.mark.parametrize("wanted", [0, 3, MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_keys_matches_semi_join(spark, skewed, as_if_large, wanted):
    keys = spark.range(wanted).selectExpr("2 * id + 5 AS key")
    assert_same_rows(
        filter_by_keys(skewed, keys, "key"), skewed.join(keys, "key", "left_semi")
    )


def test_skew_handling_preserves_aggregation_results(skewed, as_if_large):
    def aggregate(df):
        return (
            df.groupBy("key", "part")
            .count()
            .groupBy("key")
            .agg(F.max("count"), F.count("*"))
        )

    df = skewed.dropna().withColumn("part", F.col("key") % 5)
    assert_same_rows(
        aggregate_with_skew_handling(df, "key", aggregate, hot_rows=100), aggregate(df)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_handling_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    keys = [*[hot_key] * 1000, *range(100, 2100)]
    input_df = create_local_frame(
        spark, enumerate(keys), "id long, key long"
    ).repartition(10)
    partition_ids = aggregate_with_skew_handling(
        input_df,
        "key",
        lambda df: df.select(F.spark_partition_id()),
        100,
        rows_per_task=100,
    )
    partition_sizes = partition_ids.toPandas().value_counts()
    assert partition_sizes.sum() == len(keys) and partition_sizes.max() < 300


def test_running_totals_cross_block_boundaries(spark, as_if_large):
    rng = Random(2)
    values = sorted(
        {rng.choice([-1, 1e-3, 1e9]) * rng.random() for _ in range(300)} | {0.0}
    )
    rows = [
        (group, value, rng.randrange(9)) for group in "ab" for value in [None, *values]
    ]
    df = create_local_frame(
        spark, rng.sample(rows, len(rows)), "g string, x double, n bigint"
    )
    grouped = pd.DataFrame(rows, columns=["g", "x", "n"]).groupby("g")["n"]
    assert_rows(
        running_totals(df, "g", ["x"], {"n": "sum"}),
        [
            (*row, *sums)
            for row, *sums in zip(rows, grouped.cumsum(), grouped.transform("sum"))
        ],
    )


def test_totals_as_of_matches_brute_force(spark, as_if_large):
    rng = Random(3)
    times = [
        None,
        *(datetime(2025, 1, 1) + timedelta(hours=9 * step) for step in range(12)),
    ]
    keys = [1, 1, 1, 2, 3, None]
    events = [
        (rng.choice(keys), rng.choice(times), rng.randrange(50)) for _ in range(60)
    ]
    probes = [(rng.choice([*keys, 4]), rng.choice(times)) for _ in range(60)]

    def compute_expected_totals(key, time):
        values = [
            n
            for k, t, n in events
            if None not in (key, time, t) and k == key and t <= time
        ]
        return (sum(values), min(values)) if values else (None, None)

    result = totals_as_of(
        create_local_frame(spark, probes, "key int, asked timestamp_ntz"),
        create_local_frame(
            spark, events, "key int, at timestamp_ntz, n int"
        ).withColumn("m", F.col("n")),
        "key",
        "asked",
        "at",
        {"n": "sum", "m": "min"},
    )
    assert_rows(
        result, [(*probe, *compute_expected_totals(*probe)) for probe in probes]
    )


def test_max_per_step_matches_group_by_max(spark):
    rng = Random(7)
    steps = [-(2**63), -17, -16, -1, 0, 15, 16, 2**63 - 1]
    values = [None, -3, 0, 8]
    rows = [
        (rng.randrange(4), rng.choice(steps), rng.choice(values)) for _ in range(50)
    ]
    df = create_local_frame(spark, rows, "key int, step bigint, x int")
    expected = df.groupBy("key", "step").agg(F.max("x").alias("x")).dropna()
    assert_same_rows(max_per_step(df, "key", "step", "x", F.col("x")), expected)


def test_class_separation(spark, as_if_large):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 400)
    values = np.round(rng.normal(labels / 2), 1) * rng.integers(0, 2, 400)
    rows = [("mixed", *row) for row in zip(values, labels)]
    rows += [("constant", 3.0, 0), ("constant", 3.0, 1), ("one_class", 1.0, 0)]
    df = create_local_frame(spark, rows, "name string, x double, y bigint")
    non_defaults = values[labels == 0]
    defaults = values[labels == 1]
    ks = max(
        abs((non_defaults <= value).mean() - (defaults <= value).mean())
        for value in values
    )
    assert_rows(
        class_separation(df, "name", "x", "y").select(
            "name", "default_mean", "auc", "ks"
        ),
        [
            ("mixed", defaults.mean(), brute_force.roc_auc(values, labels), ks),
            ("constant", 3, 0.5, 0),
            ("one_class", None, None, None),
        ],
    )


def test_pairwise_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far_from_zero": 1e6 + base + rng.normal(size=300),
            "gappy": np.where(rng.random(300) < 0.5, np.nan, base**3),
            "constant": 0.1,
            "empty": np.nan,
            "lonely": [1.0] + [np.nan] * 299,
        }
    ).round(9)
    pdf["constant_beside_gappy"] = np.where(pdf.gappy.isna(), base, 0.7)
    pdf.loc[300] = np.nan

    def compute_expected_row(a, b):
        rows = pdf[[a, b]].dropna()
        return (
            a,
            b,
            len(rows),
            rows[a].corr(rows[b]) if rows.nunique().min() > 1 else None,
        )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        result = pairwise_correlations(
            spark.createDataFrame(pdf).repartition(5), list(pdf)
        )
        assert_rows(
            result, [compute_expected_row(a, b) for a in pdf for b in pdf if a < b]
        )


def test_sum_over_rows_tree_reduces_partitions(spark):
    df = spark.range(0, 100, numPartitions=11).selectExpr(
        "id", "nullif(id % 2, 0) AS odd"
    )
    total = sum_over_rows(
        df.select(to_double_array(df.columns)),
        lambda batch: np.nansum(batch, axis=0),
        fan_in=3,
    )
    assert total.tolist() == [4950, 50]


def test_normal_confidence_interval(spark):
    rows = [("F", 100), ("F", 200), ("M", 300), ("M", None), ("X", None)]
    assert_rows(
        mean_with_interval(
            create_local_frame(spark, rows, "g string, x double"), "g", "x"
        ),
        [("F", 2, 150, 52, 248), ("M", 1, 300, None, None), ("X", 0, None, None, None)],
    )


def test_bootstrap_interval_matches_full_resampling(spark):
    rng = np.random.default_rng(6)
    groups = {
        "skewed": rng.lognormal(5, 1.5, 300),
        "outlier": np.append(rng.integers(1, 4, 39), 300.0),
        "equal": np.full(3, 0.1),
        "single": np.array([7.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("no", None)
    ]
    df = create_local_frame(spark, rows, "g string, x double")
    result = mean_with_bootstrap(df, "g", "x").collect()
    assert {row.g for row in result} == set(groups)
    for row in result:
        values = groups[row.g]
        assert (row.value_count, row.mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert values.min() <= row.ci_low <= row.ci_high <= values.max()
        if len(values) >= 30:
            means = rng.choice(values, (20_000, len(values))).mean(axis=1)
            low_min, low_max, high_min, high_max = np.percentile(
                means, [0.5, 6, 94, 99.5]
            )
            assert (
                low_min <= row.ci_low <= low_max and high_min <= row.ci_high <= high_max
            )


def test_downcast_uses_exclusive_type_bounds_and_preserves_values(spark):
    cases = [
        ("bigint", [-127, 126], "tinyint"),
        ("bigint", [0, 127], "smallint"),
        ("int", [-128, 0], "smallint"),
        ("bigint", [0, 32767], "int"),
        ("bigint", [0, 2**31 - 1], "bigint"),
        ("bigint", [None, 2**63 - 1], "bigint"),
        ("bigint", [None, None], "bigint"),
        ("double", [0.5, 2049.0], "float"),
        ("double", [1.0, 0.1], "double"),
        ("double", [1.0, 1e300], "double"),
        ("string", ["1", "2"], "string"),
        ("boolean", [True, None], "boolean"),
    ]
    rows = list(zip(*(values for _, values, _ in cases)))
    schema = ", ".join(f"`c.{index}` {case[0]}" for index, case in enumerate(cases))
    downcast_df = downcast_numeric(create_local_frame(spark, rows, schema))
    assert [data_type for _, data_type in downcast_df.dtypes] == [
        case[2] for case in cases
    ]
    assert_rows(downcast_df, rows, tolerance=0)


def test_downcast_converts_nan_to_null(spark):
    downcast_df = downcast_numeric(
        create_local_frame(spark, [(NAN,), (2.0,)], "x double")
    )
    assert downcast_df.dtypes == [("x", "float")]
    assert_rows(downcast_df, [(None,), (2,)])
