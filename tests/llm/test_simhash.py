"""Tests for SimHash fingerprints and neighbour search against brute-force references."""

import re
from collections import Counter
from random import Random

import pytest
import xxhash

from lendloom.llm.simhash import (
    compute_fingerprints,
    find_hamming_neighbours,
    with_neighbour_stats,
    table_masks,
)
from lendloom.operators.reshape import create_local_frame
from lendloom.scratch import materialize
from lendloom.session import session_settings
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    uses_python_execution,
    replace_words,
)
from tests.support import assert_rows, count_broadcasts, collect_rows

UINT64_MASK = 2**64 - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def simhash(text: str | None, terms: list[str] | None = None) -> int:
    votes, text = [0] * 64, text or ""
    for term, count in Counter(
        terms or re.findall("[a-z0-9]+", text.lower()) or [text]
    ).items():
        weight = min(len(term), 12) * count.bit_length()
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        votes = [
            vote + (weight if term_hash >> i & 1 else -weight)
            for i, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << i for i, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_implementation(spark):
    rows = [(i, generate_text(i, 3 * i, vocabulary=30)) for i in range(30)] + [
        (0, "?!"),
        (0, "Ab, ab; cd"),
    ]
    rows += [row for row in edge_case_rows() if (row[1] or "").isascii()]
    fingerprints_df = compute_fingerprints(make_corpus(spark, rows))
    assert not uses_python_execution(fingerprints_df)
    assert_rows(fingerprints_df, [(doc_id, simhash(text)) for doc_id, text in rows])


def test_term_weight_increases_at_power_of_two_counts(spark):
    # The other terms have a similar total weight, so being off by one step changes the fingerprint.
    counts = [
        2**exponent + offset for exponent in range(1, 18, 2) for offset in (-1, 0, 1)
    ]
    other_terms = " a bb ccc dddd eeeee ffffff ggggggg hhhhhhhh iiiiiiiii"
    texts = [
        f"{term} " * count + other_terms
        for count in counts
        for term in ("00", "ee", "zz")
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[0]),
        (None, None),
        (None, ""),
        (1, " "),
    ]
    assert_rows(
        compute_fingerprints(make_corpus(spark, rows)),
        [(i, simhash(text)) for i, text in rows],
    )


def test_tokenization_keeps_unicode_words_and_splits_unspaced_scripts(spark):
    text = "Naïve_CAFÉ2go, e\u0301t\u00e9 abc中文def Привет-мир x²"
    terms = [
        "naïve",
        "café2go",
        "e\u0301t\u00e9",
        "abc",
        "中",
        "文",
        "def",
        "привет",
        "мир",
        "x²",
    ]
    assert_rows(
        compute_fingerprints(make_corpus(spark, [(1, text)])),
        [(1, simhash(text, terms))],
    )


def test_term_weighting_uses_whole_stage_codegen(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fingerprints_df = compute_fingerprints(
            make_corpus(spark, [(1, "a b a")]).repartition(2)
        )
        plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    # An asterisk marks whole-stage codegen, which avoids copying the sorted array for each term.
    assert re.search(r"\*\(\d+\) Generate posexplode\(terms", plan)


def test_small_edits_flip_few_bits_in_any_script(spark):
    text = generate_text(1, 500)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    texts = [
        text,
        replace_words(text, [7]),
        cjk_text,
        cjk_text[1:],
        generate_text(2, 500),
    ]
    fingerprints = dict(
        collect_rows(compute_fingerprints(make_corpus(spark, enumerate(texts))))
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1]) <= 3
        and hamming_distance(fingerprints[2], fingerprints[3]) <= 3
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[4]) > 16
        and hamming_distance(fingerprints[0], fingerprints[2]) > 16
    )


@pytest.mark.parametrize(
    "radius, blocks, tile_size", [(3, 5, 8), (5, 7, 256), (7, 9, 16)]
)
def test_each_neighbour_is_found_exactly_once(spark, radius, blocks, tile_size):
    rng = Random(0)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 5)) for i in range(300)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = create_local_frame(
        spark, [(x,) for x in (*fingerprints, None)], "fingerprint long"
    )
    neighbours_df = find_hamming_neighbours(fingerprints_df, radius, blocks, tile_size)
    assert not uses_python_execution(neighbours_df)
    assert_rows(
        neighbours_df.selectExpr("fingerprint", "explode(neighbours.fingerprint)"),
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if 0 < hamming_distance(a, b) <= radius
        ],
    )


def test_tiles_are_replicated_only_for_fingerprints_with_neighbours(spark):
    # The low bits put all fingerprints in one bucket, but only 0 and 1 are within the radius.
    rng = Random(1)
    fingerprints = [
        0,
        1,
        None,
        *(to_signed_int64(rng.getrandbits(48) << 16) for _ in range(200)),
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        neighbours_df = find_hamming_neighbours(
            create_local_frame(spark, [(x,) for x in fingerprints], "fingerprint long")
        )
        assert sorted(row.fingerprint for row in neighbours_df.collect()) == [0, 1]
    plan_node = neighbours_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() <= 2 * len(
        table_masks(7, 9)
    )


def test_default_radius_finds_near_duplicates_without_false_positives(spark):
    # Each text and its near duplicate have a Jaccard similarity of 0.86 on five-word shingles.
    originals = [(i, generate_text(i, 200)) for i in range(100)]
    near_duplicates = [
        (100 + i, replace_words(text, [50, 100, 150], f"v{i}")) for i, text in originals
    ]
    stats = with_neighbour_stats(
        compute_fingerprints(make_corpus(spark, originals + near_duplicates))
    ).collect()
    assert all(
        row.n_near <= 1 and row.first_near_id % 100 == row.doc_id % 100 for row in stats
    )
    assert sum(row.first_near_id < row.doc_id for row in stats) >= 95


@pytest.mark.parametrize("bits, search", [(3, {"radius": 3, "blocks": 5}), (7, {})])
def test_duplicate_fingerprints_count_as_neighbours(spark, bits, search):
    rows = [*[(5, 0)] * 500, (None, 2**bits - 1), (2, 4**bits - 1), (1, -1), (3, None)]
    stats_df = with_neighbour_stats(
        create_local_frame(spark, rows, "doc_id long, fingerprint long"), **search
    )
    expected = [
        *[(5, 500, 5)] * 500,
        (None, 501, 2),
        (2, 1, 2),
        (1, 0, 1),
        (3, None, None),
    ]
    assert_rows(stats_df.drop("fingerprint"), expected)
    assert with_neighbour_stats(compute_fingerprints(make_corpus(spark, []))).isEmpty()


def test_neighbour_search_does_not_broadcast_fingerprints(spark, monkeypatch):
    broadcast_counts = []

    def materialize_spy(df):
        broadcast_counts.append(count_broadcasts(df))
        return materialize(df)

    monkeypatch.setattr("lendloom.llm.simhash.materialize", materialize_spy)
    fingerprints_df = create_local_frame(
        spark, [(1, 0), (2, 7), (3, -1)], "doc_id long, fingerprint long"
    )
    assert_rows(
        materialize_spy(with_neighbour_stats(fingerprints_df)),
        [(1, 0, 1, 1), (2, 7, 1, 1), (3, -1, 0, 3)],
    )
    assert len(broadcast_counts) > 1 and not any(broadcast_counts)


def test_rejects_too_few_blocks_for_radius():
    with pytest.raises(ValueError, match="radius"):
        table_masks(radius=4, blocks=4)
