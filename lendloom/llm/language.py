"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams, and all filters use the same hash functions. Each
slot stores one bit per language, so ANDing an n-gram's slots gives a bitmask of the languages that
contain it. A text's hits are counted per language and corrected for expected false positives, and
the language with the highest corrected count is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm.documents import row_key, unique_column_name
from lendloom.llm.ragged import Ragged, alphabet, to_code_points
from lendloom.llm.tasks import chunk_texts, map_batches, text_udf
from lendloom.operators.grouping import summarize
from lendloom.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 5_000

# Minimum fraction of known n-grams for a text to match a trained language. Held-out texts in a
# trained language score about 0.95; other languages in the same script score 0.3 to 0.45.
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 5
_SLOT_BITS = 22

# Odd 32-bit multipliers: one for the rolling n-gram hash, and one per Bloom filter hash function.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x27D4EB2F, 0x165667B1)

# To enter a language's filter, an n-gram needs a minimum frequency in that language (bounding the
# load factor) and relative to every other language (excluding foreign-language passages).
_MIN_FREQUENCY = 2e-6
_MIN_RELATIVE_FREQUENCY = 0.25

# Lookup table: row m holds the eight bits of byte value m.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def ngram_hashes(texts: Sequence[str]) -> Iterator[Ragged]:
    """Yield n-gram hashes of lowercased words, including word boundaries, for each n from 2."""
    chars = to_code_points(texts)
    char_tables = alphabet()
    is_letter = char_tables.is_letter[chars.values]
    codes = char_tables.lower[chars.values] * is_letter + np.uint32(1)
    hashes = codes
    in_word = is_letter | np.roll(is_letter, -1)
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = hashes * _ROLLING_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        hashes += np.roll(codes, -offset)
        yield chars.with_values(hashes).where(in_word)
        in_word = in_word & np.roll(is_letter, -offset)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most common language first. Filter i is bit ``i % 8`` of ``slots[i // 8]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of n-grams per language, and its n-gram count."""
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.slots), 8))
        for ngrams in ngram_hashes(texts):
            totals += ngrams.sizes()
            bin_offsets = ngrams.spread(256 * np.arange(len(texts)))
            probes = [
                ngrams.values * np.uint32(multiplier) >> (32 - _SLOT_BITS)
                for multiplier in _PROBE_MULTIPLIERS
            ]
            for plane, slots in enumerate(self.slots):
                masks = reduce(np.bitwise_and, map(slots.take, probes))
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1), totals

    def identify(self, texts: Sequence[str]) -> dict[str, Sequence]:
        """Return the predicted language (``lang_pred``) and ``score`` of each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores, totals = self.coverage(texts)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(totals, predictions, UNDETERMINED),
            "score": scores.max(axis=1),
        }


def fit_language_filters(
    docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageFilters:
    """Build a Bloom filter for each ``lang`` value from about ``sample_per_language`` texts.

    Sampling is hash-based and deterministic. Rows with no language or text are skipped, and
    duplicate texts count once. If no usable rows remain, the result has no languages.
    """
    labelled_docs = docs.select("doc_id", "lang", "text").where(
        (F.col("lang") != UNDETERMINED) & (F.col("text") != "")
    )
    ranked_languages = (
        labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    doc_counts = dict(ranked_languages.limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    slots = np.zeros((-(-len(doc_counts) // 8), 1 << _SLOT_BITS), np.uint8)
    if doc_counts:
        language_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        sample_bucket = F.pmod(
            row_key(), F.lit(list(doc_counts.values()))[F.col("language")]
        )
        sample = labelled_docs.withColumn("language", language_index).where(
            sample_bucket < sample_per_language
        )
        nonzero = _compute_nonzero_slots(
            sample.select("language", "text").distinct()
        ).toArrow()
        slots[nonzero["plane"].to_numpy(), nonzero["slot"].to_numpy()] = nonzero[
            "mask"
        ].to_numpy()
    load_factors = np.array(
        [(slots[i // 8] >> i % 8 & 1).mean() for i in range(len(doc_counts))]
    )
    return LanguageFilters(
        tuple(doc_counts), slots, load_factors ** len(_PROBE_MULTIPLIERS)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for texts in chunk_texts(batch["text"].filter(languages == language)):
                hashes = np.concatenate(
                    [rows.values for rows in ngram_hashes(texts.to_pylist())]
                )
                ngrams, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch(
                    [np.full(len(ngrams), language), ngrams.astype(np.int64), counts],
                    ["language", "ngram", "uses"],
                )


def _compute_nonzero_slots(sample: DataFrame) -> DataFrame:
    """Compute the filters' non-zero bytes. The row count is bounded by the total filter size."""
    partial_counts = map_batches(
        sample, _count_ngrams, "language int, ngram long, uses long"
    )
    counts = materialize(
        summarize(partial_counts, ["language", "ngram"], uses=F.sum("uses"))
    )
    totals = F.broadcast(summarize(counts, "language", total=F.sum("uses")))
    frequency = F.col("uses") / F.col("total")
    selected_ngrams = (
        counts.join(totals, "language")
        .where(frequency >= _MIN_FREQUENCY)
        .withColumn("top_share", F.max(frequency).over(Window.partitionBy("ngram")))
        .where(frequency >= _MIN_RELATIVE_FREQUENCY * F.col("top_share"))
    )
    probes = [
        F.shiftright(F.col("ngram") * multiplier % 2**32, 32 - _SLOT_BITS)
        for multiplier in _PROBE_MULTIPLIERS
    ]
    bits = selected_ngrams.select(
        F.shiftright("language", 3).alias("plane"),
        F.explode(F.array(*probes)).alias("slot"),
        F.expr("shiftleft(1, language % 8)").alias("bit"),
    )
    return summarize(bits, ["plane", "slot"], mask=F.bit_or("bit"))


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double"
    return text_udf(
        docs.sparkSession, lambda texts: broadcast_filters.value.identify(texts), schema
    )("text")


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the fraction of n-grams found in that language.

    Only ``text`` is read, without truncation. Ties go to the more common language. Null texts and
    texts with no letters get ``und`` with score 0, as do all texts if ``filters`` has no languages.
    """
    temp_col = unique_column_name(docs, "_language")
    output_columns = {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(temp_col, _predict_language(docs, filters))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all trained languages. If none were
    trained and ``languages`` is not given, only texts with no letters are dropped.
    """
    if not filters.languages and languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "_language")
    prediction = F.col(temp_col)
    allowed_languages = list(filters.languages if languages is None else languages)
    is_match = prediction["lang_pred"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_language(docs, filters))
        .where(is_match)
        .drop(temp_col)
    )
