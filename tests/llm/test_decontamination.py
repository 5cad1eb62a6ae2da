"""Tests for decontamination against a brute-force reference. Items and their corrupted copies are synthetic."""

from itertools import combinations
from random import Random

import pytest

from lendloom.llm import decontamination
from lendloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from lendloom.operators.reshape import create_local_frame
from tests.llm.brute_force import has_window_overlap
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    replace_words,
    with_colliding_columns,
)
from tests.support import assert_rows

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 16)),
    (3, generate_text(3, 8)),
    (4, "too short"),
    (5, None),
]


def make_benchmark(spark, items):
    return with_colliding_columns(
        create_local_frame(spark, items, "item_id long, text string")
    )


def test_detects_overlap_with_any_three_substitutions_in_window(spark):
    rows = list(
        enumerate(
            replace_words(generate_text(2, 16), positions)
            for positions in combinations(range(16), 3)
        )
    )
    docs = make_corpus(
        spark, [*rows, (-1, replace_words(generate_text(2, 16), [0, 1, 2, 3]))]
    )
    clean_docs = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id"), [(-1,)])


@pytest.mark.parametrize(
    "filter_bits", [1 << 29, 64], ids=["roomy_filter", "full_filter"]
)
def test_flags_match_brute_force_alignment_search(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng, rows = Random(0), edge_case_rows()
    for doc_id in range(150):
        item = rng.choice(BENCHMARK_ITEMS[:4])[1]
        replaced_positions = [
            i for i in range(len(item.split())) if rng.random() < doc_id % 5 / 10
        ]
        passage = (
            replace_words(item, replaced_positions)
            .upper()
            .replace(" ", rng.choice([" ", ",\n"]))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(50 + doc_id, doc_id % 7)} {passage} {generate_text(0, doc_id % 3)}",
            )
        )
    rows += [rows[-5], (None, generate_text(1, 40))]
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (None, generate_text(1, 20))]
    flagged = flag_contamination(make_corpus(spark, rows), make_benchmark(spark, items))
    expected_counts = [
        (i, sum(has_window_overlap(text, item) for _, item in set(items)))
        for i, text in rows
    ]
    assert 30 < sum(count > 0 for _, count in expected_counts) < 120
    assert_rows(
        flagged.drop("matched_words"),
        [(i, count > 0, count) for i, count in expected_counts],
    )


def test_locates_overlap_at_end_of_long_document(spark):
    excerpt = " ".join(generate_text(1, 40).split()[10:30])
    docs = make_corpus(
        spark, [(7, f"{generate_text(9, 90_000)} {replace_words(excerpt, [5])}")]
    )
    overlaps = find_overlaps(docs, make_benchmark(spark, BENCHMARK_ITEMS)).drop(
        "row_key"
    )
    assert_rows(overlaps, [(7, 1, 90_000, 90_019, 19, 40)])


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert flag_contamination(
        make_corpus(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    flagged = flag_contamination(
        make_corpus(spark, [(1, generate_text(1, 40))]), make_benchmark(spark, [])
    )
    assert_rows(flagged, [(1, False, 0, 0)])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))
