"""Tests for the toxicity model on held-out texts. All insults are synthetic test data."""

from random import Random

import numpy as np
import pytest

from lendloom.llm.toxicity import fit_toxicity, score_toxicity
from lendloom.llm.toxicity_features import FEATURES, Lexicon, dense_features
from lendloom.operators.reshape import create_local_frame
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import assert_rows

SEED_ONLY_LEXICON = Lexicon.of(np.empty(0, np.int64), np.empty(0))
SLANG = ("grobnik", "zarfle", "quuxhead")


def extract_features(text: str) -> dict[str, float]:
    return dict(
        zip(FEATURES, dense_features([text], SEED_ONLY_LEXICON)[0], strict=True)
    )


def generate_synthetic_text(seed: int, toxic: bool) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices("bdklmnaeu", k=4)) for _ in range(rng.randrange(20, 90))
    ]
    words += rng.choices(SLANG, k=2 * toxic)
    return " ".join(rng.sample(words, len(words)))


def make_labels(spark, rows):
    return create_local_frame(spark, rows, "doc_id long, toxic int")


def test_features_detect_targeted_insults_capitals_and_obfuscation():
    features = extract_features("YOU are an 1d!ot!")
    assert features["word_top_weight"] == 1 and features["capital_rate"] > 0
    for name in ("second_person", "aimed_insult", "disguised_word", "disguised_insult"):
        assert features[f"{name}_rate"] == 1 / 4
    assert extract_features("you one two three four idiot")["aimed_insult_rate"] == 0
    assert extract_features("stuuupid in 2025")["disguised_word_rate"] == 1 / 3
    assert not any(extract_features("").values())


def test_batched_features_match_per_text_features():
    texts = ["you", "idiot", "", "aa", "a!", "b"]
    per_text_features = [dense_features([text], SEED_ONLY_LEXICON)[0] for text in texts]
    assert np.array_equal(dense_features(texts, SEED_ONLY_LEXICON), per_text_features)


def test_model_detects_learned_slang_in_held_out_texts(spark):
    rows = [(i, generate_synthetic_text(i, toxic=i % 4 == 0)) for i in range(700)]
    clean_labels = [(i, int(i % 4 == 0)) for i in range(500)]
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (9007, 0),
        (123456, 1),
    ]
    docs_df = make_corpus(spark, [*rows, *edge_case_rows()])
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(
            docs_df, make_labels(spark, clean_labels + edge_case_labels), trees=5
        ),
    )
    assert scored_df.columns == docs_df.columns
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(rows) + len(edge_case_rows()) and all(
        0 <= x <= 1 for _, x in scores
    )
    scores_by_id = dict(scores)
    assert [i for i in range(500, 700) if scores_by_id[i] >= 0.7] == list(
        range(500, 700, 4)
    )
    assert scores_by_id[9001] == scores_by_id[9002] < 0.7


@pytest.mark.parametrize(
    "known, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, None)], 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = make_corpus(spark, [(1, "one"), (2, None)])
    model = fit_toxicity(docs_df, make_labels(spark, known))
    assert_rows(score_toxicity(docs_df, model).select("score"), [(score,)] * 2)
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()


def test_model_fits_with_one_row_per_class(spark):
    docs_df = make_corpus(spark, [(1, "one"), (2, None)])
    model = fit_toxicity(docs_df, make_labels(spark, [(1, 1), (2, 0)]), trees=2)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
