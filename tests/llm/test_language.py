"""Tests for language identification on held-out texts in synthetic languages."""

from collections import Counter
from dataclasses import replace
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from lendloom.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_filters,
)
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows

# Use enough languages that the bitmask needs more than one byte.
LANGUAGES = [f"l{i}" for i in range(11)]


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    syllable_rng = Random(language)
    word_rng = Random(seed)
    syllables = [
        "".join(syllable_rng.choices(ascii_lowercase + "äéñ", k=2)) for _ in range(12)
    ]
    return " ".join("".join(word_rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (i, generate_language_text(lang, i), lang)
        for lang in LANGUAGES
        for i in range(20)
    ]
    unlabelled_rows = [(*row, None) for row in edge_case_rows()]
    return fit_language_filters(
        make_corpus(spark, [*rows, *unlabelled_rows, (None, None, "l0")], "lang")
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    rows = [
        (i, generate_language_text(lang, i, 5).upper(), lang)
        for lang in LANGUAGES
        for i in range(50, 60)
    ]
    predictions = identify_languages(
        make_corpus(spark, rows, "lang"), filters
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.7 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*edge_case_rows(), (1, "12 + 3 ½ Ⅳ"), (2, "ж")]
    predictions = identify_languages(make_corpus(spark, rows), filters).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (LANGUAGES if has_letter else ["und"])
            and 0 <= row.score <= 1
        )


def test_prediction_uses_full_text(filters):
    text = f"{generate_language_text('l1', 0, 30_000)} {generate_language_text('l9', 0, 40_000)}"
    assert list(filters.identify([text])["lang_pred"]) == ["l9"]


def test_coverage_corrects_for_false_positives_in_saturated_filter(filters):
    slots = filters.slots.copy()
    rates = filters.false_positive_rates.copy()
    slots[0] |= np.random.default_rng(0).random(slots.shape[1]) < 0.8
    rates[0] = 0.8**2
    saturated_filters = replace(filters, slots=slots, false_positive_rates=rates)
    noise = "".join(Random(0).choices("абвгдежзиклмноп ", k=6000))
    (coverage,), _ = saturated_filters.coverage(
        [f"{generate_language_text(filters.languages[1], 0, 400)} {noise}"]
    )
    assert coverage[0] < 0.15 and coverage.argmax() == 1


def test_filter_drops_unknown_and_unselected_languages(spark, filters):
    texts = [
        generate_language_text("l1", 99),
        generate_language_text("l2", 99),
        "совсем другой язык",
        "404",
        None,
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    filtered_df = filter_by_language(docs_df, filters)
    assert filtered_df.schema == docs_df.schema
    assert_rows(filtered_df.select("doc_id"), [(0,), (1,)])
    assert_rows(filter_by_language(docs_df, filters, ["l2"]).select("doc_id"), [(1,)])
    assert filter_by_language(make_corpus(spark, []), filters).collect() == []


def test_filter_drops_unseen_language_in_same_script_and_keeps_known_languages(
    spark, medium_dir
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    fitted_filters = fit_language_filters(
        docs_df.where("lang != 'fr' AND doc_id % 5 != 0")
    )
    held_out_df = docs_df.where("lang = 'fr' OR doc_id % 5 = 0")
    counts_before, counts_after = (
        Counter(row.lang == "fr" for row in df.select("lang").collect())
        for df in (held_out_df, filter_by_language(held_out_df, fitted_filters))
    )
    assert (
        counts_after[True] < 0.05 * counts_before[True]
        and counts_after[False] >= 0.99 * counts_before[False]
    )


def test_empty_filters_predict_undetermined_and_drop_only_texts_without_letters(spark):
    empty_filters = fit_language_filters(make_corpus(spark, [], "lang"))
    docs_df = make_corpus(spark, [(1, "words"), (2, "123")])
    assert_rows(
        identify_languages(docs_df, empty_filters).select("lang_pred", "score"),
        [("und", 0)] * 2,
    )
    assert_rows(filter_by_language(docs_df, empty_filters).select("doc_id"), [(1,)])
