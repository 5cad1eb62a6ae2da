"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the features is mined from the labelled texts, so it adapts to their languages
and slang. Featurizing a text with a lexicon mined from that text would leak its label and make the
trees overfit. Training features therefore use out-of-fold lexicons, and calibration uses a fold
held out from tree training.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.documents import (
    WORD_PATTERN,
    row_key,
    unique_column_name,
    text_or_empty,
)
from lendloom.llm.ragged import Ragged, to_code_points
from lendloom.llm.tasks import text_udf
from lendloom.llm.toxicity_features import (
    WEIGHT_TIERS,
    Lexicon,
    dense_features,
    tokenize,
)
from lendloom.operators.grouping import first_per_group, summarize
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 50_000
NUM_FOLDS = 5

# Minimum rows per class required to hold out the last fold for calibration.
_MIN_CALIBRATION_ROWS = 10

# Z-score for the Wilson lower bound on a term's toxic rate, which determines its weight.
_WILSON_Z = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT model and calibrator. With fewer than two classes, only the base rate is set."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` documents with a ``toxic`` label of 0 or 1.

    Sampling is hash-based. Null ids and labels are dropped, a document with multiple labels is
    toxic if any of them is 1, and texts are deduplicated.
    """
    sample_df = materialize(_training_sample(docs, labels, max_training_rows))
    class_counts = np.zeros((NUM_FOLDS, 2))
    for fold, label, n_rows in sample_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = n_rows
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    lexicon, *fold_lexicons = _mine_lexicons(sample_df, base_rate)
    features_df = materialize(
        union_by_name(
            sample_df.where(F.col("fold") == fold).select(
                "draw",
                "fold",
                "label",
                _feature_vector(docs, out_of_fold_lexicon).alias("features"),
            )
            for fold, out_of_fold_lexicon in enumerate(fold_lexicons)
        )
    )
    # Sort the bounded sample so floating-point rounding cannot break split ties unpredictably.
    train_df = calibration_df = features_df.coalesce(1).sortWithinPartitions("draw")
    if min(*class_counts[-1], *class_counts[:-1].sum(axis=0)) >= _MIN_CALIBRATION_ROWS:
        is_last_fold = F.col("fold") == NUM_FOLDS - 1
        train_df, calibration_df = train_df.where(~is_last_fold), train_df.where(
            is_last_fold
        )
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=64,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=0,
    ).fit(materialize(train_df))
    raw_scores_df = _raw_scores(calibration_df, gbt_model, "features", "raw")
    calibrator = IsotonicRegression(featuresCol="raw").fit(
        materialize(raw_scores_df.select("raw", "label"))
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibrator)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the toxicity probability based only on the full ``text``.

    All rows are preserved. Null texts are scored as empty strings.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    features_col, raw_col, score_col = (
        unique_column_name(docs, name) for name in ("_features", "_raw", "_score")
    )
    features_df = docs.withColumn(features_col, _feature_vector(docs, model.lexicon))
    calibrator = (
        model.calibration.copy().setFeaturesCol(raw_col).setPredictionCol(score_col)
    )
    scored_df = calibrator.transform(
        _raw_scores(features_df, model.trees, features_col, raw_col)
    )
    return scored_df.withColumn("score", F.col(score_col)).drop(
        features_col, raw_col, score_col
    )


def _raw_scores(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    scorer = trees.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    scored_df = scorer.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored_df.withColumn(output_col, vector_to_array(F.col(output_col))[1])


def _feature_vector(docs: DataFrame, lexicon: Lexicon) -> Column:
    def extract_features(texts: list[str]) -> dict:
        matrix = dense_features(texts, lexicon)
        return {"values": Ragged.of(matrix.ravel(), np.full(*matrix.shape)).to_arrow()}

    feature_struct = text_udf(
        docs.sparkSession, extract_features, "values array<double>"
    )("text")
    return array_to_vector(feature_struct["values"])


def _training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels_df = summarize(valid_labels_df, "doc_id", label=F.max("toxic"))
    matched_df = doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = (
        matched_df.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    unique_docs_df = first_per_group(
        texts_df.withColumn("row_key", row_key()), "doc_id", ["row_key"]
    )

    # Drop near-duplicates, which would skew the lexicon. Most share their smallest word hashes.
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    hashes = F.sort_array(
        F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    )
    signature = F.hash(F.slice(hashes, 1, 4))
    signatures_df = unique_docs_df.select(
        "draw", "label", "text", signature.alias("copy")
    )
    deduplicated_df = first_per_group(signatures_df, ["copy", "label"], ["draw"])
    return deduplicated_df.withColumn("fold", F.pmod("copy", F.lit(NUM_FOLDS)))


def _term_weight(n_toxic: Column, n_texts: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of the toxic rate, rescaled from [base_rate, 1] to [0, 1]."""
    margin = _WILSON_Z * F.sqrt(
        F.try_divide(n_toxic * (n_texts - n_toxic), n_texts) + _WILSON_Z**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - margin) / (n_texts + _WILSON_Z**2)
    return F.coalesce((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))


def _mine_lexicons(sample_df: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return the full-sample lexicon, followed by the out-of-fold lexicon for each fold."""

    def extract_terms(texts: list[str]) -> dict:
        words, stems, _ = tokenize(to_code_points(texts))
        return {"words": words.to_arrow(), "stems": words.with_values(stems).to_arrow()}

    terms_udf = text_udf(
        sample_df.sparkSession, extract_terms, "words array<long>, stems array<long>"
    )
    doc_terms_df = sample_df.select(
        "fold", "label", terms_udf("text").alias("terms")
    ).select(
        "fold",
        "label",
        F.explode(F.array_union("terms.words", "terms.stems")).alias("term"),
    )
    fold_filters = [F.lit(True), *(F.col("fold") != fold for fold in range(NUM_FOLDS))]
    weights = [
        _term_weight(
            F.count_if(fold_filter & (F.col("label") == 1)),
            F.count_if(fold_filter),
            base_rate,
        )
        for fold_filter in fold_filters
    ]
    max_weight = F.array_max("weights")
    weights_df = summarize(doc_terms_df, "term", weights=F.array(*weights)).where(
        max_weight >= WEIGHT_TIERS[0]
    )
    table = (
        weights_df.orderBy(max_weight.desc(), "term").limit(MAX_LEXICON_TERMS).toArrow()
    )
    hashes = table["term"].to_numpy()
    lexicon_weights = (
        Ragged.from_arrow(table["weights"]).values.reshape(-1, len(fold_filters)).T
    )
    return [
        Lexicon.of(hashes[w >= WEIGHT_TIERS[0]], w[w >= WEIGHT_TIERS[0]])
        for w in lexicon_weights
    ]
