"""Tests that source mixing meets its targets, interleaves proportionally and is deterministic."""

from collections import Counter

import pytest

from lendloom.llm.mixing import plan_mix, weights_by_name, round_robin_weights
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    uses_python_execution,
)
from tests.support import assert_rows, assert_same_rows


def make_source_rows(**doc_counts: int) -> list[tuple]:
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    return [
        (i, generate_text(i, 10), None if name == "none" else name)
        for i, name in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large):
    docs_df = make_corpus(spark, make_source_rows(Z=150, a=4, b=21, none=25), "source")
    mix = plan_mix(docs_df, round_robin_weights(1, 2, 3))
    # Of 2000 words, "a" is capped at 120 and then "b" at 630; the other two split 1250 equally.
    expected_targets = [("Z", 1, 625), ("a", 2, 120), ("b", 3, 630), (None, 1, 625)]
    assert_rows(mix.sources.select("source", "weight", "target"), expected_targets)

    report = mix.report().toPandas()
    by_source = report.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert ((by_source.taken - by_source.target).abs() < 10).all()
    assert 1990 <= report.taken.sum() <= 2000 and report.copies.max() == 3

    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns and not uses_python_execution(mixed_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == Counter(dict(zip(report.doc_id, report.copies)))


def test_stream_is_proportionally_interleaved_and_deterministic(spark):
    rows = make_source_rows(a=100, b=100, unused=10)
    weighting = weights_by_name({"a": 1, "b": 3})
    mix = plan_mix(make_corpus(spark, rows, "source"), weighting, budget=805)
    stream = mix.stream.orderBy("start").collect()
    assert [row.start for row in stream] == list(range(0, 800, 10))
    is_source_a = [row.doc_id < 100 for row in stream]
    assert all(abs(sum(is_source_a[:length]) - length / 4) <= 1 for length in range(81))
    assert [row.doc_id for row in stream] != sorted(row.doc_id for row in stream)
    assert max(row.doc_id for row in stream) < 200

    rerun_mix = plan_mix(
        make_corpus(spark, rows[::-1], "source").repartition(5), weighting, budget=805
    )
    assert_same_rows(rerun_mix.stream, mix.stream)


def test_counts_edge_case_rows_and_long_text_does_not_skew_other_sources(spark):
    rows = [*((*row, "odd") for row in edge_case_rows()), *make_source_rows(plain=300)]
    mix = plan_mix(
        make_corpus(spark, rows, "source"), round_robin_weights(1), budget=4000
    )
    report_df = mix.report()
    assert_rows(
        report_df.select("doc_id", "size"),
        [(i, len(split_words(text))) for i, text, _ in rows],
    )
    assert report_df.where("taken > 3 * size OR size = 0 AND copies > 0").isEmpty()
    assert report_df.where("source = 'plain'").groupBy().sum("taken").first()[0] == 2000


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no_rows", "no_words"])
def test_empty_input_produces_empty_mix(spark, rows):
    docs_df = make_corpus(spark, rows, "source")
    mix = plan_mix(docs_df, round_robin_weights(1, 2, 3))
    assert_rows(
        mix.report().select("doc_id", "target", "taken"), [(1, 0, 0)] * len(rows)
    )
    assert mix.apply(docs_df).isEmpty()
