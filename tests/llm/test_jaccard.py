"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import documents, incidence, jaccard
from lendloom.llm.components import find_connected_components
from lendloom.llm.jaccard import drop_near_duplicates, jaccard_join
from lendloom.llm.ragged import Ragged
from lendloom.operators import skew
from lendloom.operators.reshape import create_local_frame
from lendloom.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, replace_words
from tests.support import assert_rows


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with near and exact duplicates, a chain, a shared passage and borderline pairs."""
    rng = Random(1)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 60)
    texts = [
        replace_words(base_text, rng.sample(range(120), 1 + i % 4)) for i in range(90)
    ]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 103]) for start in range(0, 290, 8)]
    texts += [generate_text(4, 50)] * 40
    texts += [f"{generate_text(100 + i, i)} {passage}" for i in range(45)]
    borderline_words = generate_text(5, 23).split()
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:20]),
        " ".join(borderline_words[4:]),
    ]
    texts += [generate_text(200 + i, 12, vocabulary=2) for i in range(40)]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é", "a a a a a", "a a a a"]
    doc_ids = rng.sample(range(5000), len(texts))
    return [
        *zip(doc_ids, texts),
        *edge_case_rows(),
        (None, generate_text(4, 50)),
        (9008, base_text),
    ]


@pytest.mark.parametrize(
    "width, threshold, block_entries",
    [(4, "0.85", 2000), (2, "0.5", incidence.BLOCK_ENTRIES)],
)
def test_jaccard_join_matches_brute_force(spark, width, threshold, block_entries):
    rows = make_near_duplicate_rows()
    joined_df = jaccard_join(
        make_corpus(spark, rows), width, float(threshold), True, block_entries
    )
    assert_rows(joined_df, brute_force.jaccard_join(rows, width, threshold))


def test_components_are_unchanged_without_link_counts(spark):
    rows = make_near_duplicate_rows()
    joined_df = jaccard_join(
        make_corpus(spark, rows), 4, 0.85, count_links=False, block_entries=300
    )
    assert_rows(
        joined_df, [row[:3] for row in brute_force.jaccard_join(rows, 4, "0.85")]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_multiply = jaccard._multiply_blocks
    sent_row_counts = []

    def multiply_spy(docs_df, assigned_df, *args):
        sent_row_counts.append(assigned_df.selectExpr("explode(partners)").count())
        return original_multiply(docs_df, assigned_df, *args)

    monkeypatch.setattr(jaccard, "_multiply_blocks", multiply_spy)
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    docs_df = make_corpus(
        spark, [(i, f"{generate_text(1, 60)} copy{i}") for i in range(3000)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = jaccard_join(docs_df, count_links=False, block_entries=3000)
        assert_rows(joined_df, [(i, 57, 0) for i in range(3000)])
    assert sum(sent_row_counts) < 4 * 3000


def test_deduplication_keeps_one_row_per_cluster_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", 0)
    text = generate_text(1, 100)
    duplicates = [
        (3, text),
        (2, replace_words(text, [50])),
        (None, text),
        (2, text.upper()),
    ]
    docs_df = make_corpus(spark, [*duplicates, *edge_case_rows()])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(2,), *((row[0],) for row in set(edge_case_rows()))],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no_rows", "no_words"]
)
def test_empty_input_produces_no_links(spark, rows):
    assert_rows(jaccard_join(make_corpus(spark, rows)), [(i, 0, i, 0) for i, _ in rows])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_corpus(spark, []), threshold=0)


BLOCKS_STRATEGY = st.lists(st.sets(st.integers(-3, 12)), min_size=1, max_size=60)


@given(BLOCKS_STRATEGY, BLOCKS_STRATEGY, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_overlap_counts_match_set_intersection_sizes(left, right, repeats):
    def make_block(sets):
        return Ragged.of(
            np.array([x for row in sets for x in row], int), list(map(len, sets))
        )

    counts = incidence.overlap_counts(make_block(left), make_block(right * repeats))
    assert counts.tolist() == [[len(a & b) for b in right * repeats] for a in left]


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7000, 7000),
    ]
    components_df = find_connected_components(
        create_local_frame(spark, edges * 2, "one long, other long")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 500)
    ]
    assert_rows(components_df, expected)
