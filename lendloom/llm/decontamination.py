"""Detect benchmark contamination in training documents using spaced-seed hashing.

A seed is the hash of the words selected by a mask. Positions marked 0 are ignored, so some seeds
still match after word substitutions. Document seeds are joined to benchmark item seeds. Each hit
gives a candidate alignment between a document and an item, which is then verified word by
word.

A size-capped Bloom filter drops nearly all document seeds before the shuffle. It has no false
negatives; a larger benchmark only lets more seeds through to the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.documents import join_to_corpus, let, row_key
from lendloom.llm.ragged import (
    Ragged,
    alphabet,
    to_code_points,
    hash_windows,
    hash_words,
)
from lendloom.llm.tasks import text_udf
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.scratch import materialize

_BLOOM_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 29
_BLOOM_NUM_HASHES = 4

_SEEDS_SCHEMA = "words array<int>, seeds array<long>, positions array<long>"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap threshold: at least ``matches`` of ``window`` consecutive aligned words are equal.

    Items with fewer than ``matches`` words must match in full; those shorter than every mask never
    match. The masks must be lossless: for any allowed mismatches, some mask placement avoids them.
    """

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = ("1111111", "111010111", "11100100111", "1100010100111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.window - self.matches):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {mismatches} are unequal"
                )

    def offsets(self) -> list[list[int]]:
        """Return the word offsets selected by each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    Rows have ``doc_id``, ``row_key``, ``item_id``, the overlap's zero-based ``first_word`` and
    ``last_word`` in the document, and the number of ``matched_words`` out of ``item_words``.

    Words are lowercased alphanumeric runs, so matching ignores case, punctuation and line breaks.
    Null and empty texts never match, and both inputs are deduplicated.
    """
    spark = docs.sparkSession
    all_seeds_udf = text_udf(
        spark, lambda texts: _extract_seeds(texts, rule, None), _SEEDS_SCHEMA
    )
    items = materialize(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            F.xxhash64("item_id", "text").alias("item"),
            all_seeds_udf("text").alias("t"),
        )
        .select("item_id", "item", "t.*")
    )
    item_seeds = _explode_seeds(items, "item", "item_position")
    bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))

    filtered_seeds_udf = text_udf(
        spark, lambda texts: _extract_seeds(texts, rule, bloom.value), _SEEDS_SCHEMA
    )
    candidates = materialize(
        docs.select(
            "doc_id", row_key().alias("row_key"), filtered_seeds_udf("text").alias("t")
        )
        .select("doc_id", "row_key", "t.*")
        .where(F.size("seeds") > 0)
        .dropDuplicates(["row_key"])
    )
    hits = lookup_join(
        _explode_seeds(candidates, "row_key", "position"), item_seeds, "seed", "inner"
    )
    shift = (F.col("position") - F.col("item_position")).cast("int")
    alignments = materialize(
        hits.select("row_key", "item", shift.alias("shift")).distinct()
    )

    item_words = items.select("item", "item_id", F.col("words").alias("wanted"))
    pairs = lookup_join(alignments, item_words, "item").join(candidates, "row_key")
    return pairs.select("doc_id", "row_key", "item_id", F.inline(_verify_overlap(rule)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matched_words`` for each input row.

    ``n_items`` counts the overlapping items, and ``matched_words`` is the most words matched with
    any one item. If the benchmark is empty, no row is flagged.
    """
    overlap_stats = summarize(
        find_overlaps(docs, benchmark, rule),
        "row_key",
        n_items=F.count_distinct(F.struct("item_id")),
        matched_words=F.max("matched_words").cast("long"),
    )
    doc_keys = materialize(docs.select("doc_id", row_key().alias("row_key")))
    doc_stats = lookup_join(doc_keys, overlap_stats, "row_key").fillna(
        0, ["n_items", "matched_words"]
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return doc_stats.select("doc_id", contaminated, "n_items", "matched_words")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, rule).select("row_key").distinct()
    )
    return join_to_corpus(docs, row_key(), contaminated_keys, "left_anti")


def _extract_seeds(
    texts: Sequence[str], rule: OverlapRule, bloom: np.ndarray | None
) -> dict:
    """Return each text's seeds that pass the optional filter, plus its word hashes if any do."""
    chars = to_code_points(texts)
    char_tables = alphabet()
    lowercased = chars.with_values(char_tables.lower[chars.values])
    words = hash_words(lowercased, char_tables.is_letter_or_digit[chars.values])
    starts, seeds = [], []
    for offsets in rule.offsets():
        hashes, is_complete = hash_windows(words, offsets)
        indices = (
            np.arange(len(hashes))
            if bloom is None
            else _probe_bloom_filter(hashes, bloom)
        )
        starts.append(indices[is_complete[indices]])
        seeds.append(hashes[starts[-1]])
    starts = np.concatenate(starts)
    seeds = np.concatenate(seeds)
    order = np.argsort(starts, kind="stable")
    seeds_by_text = Ragged(seeds[order], np.searchsorted(starts[order], words.bounds))
    positions = starts[order] - seeds_by_text.spread(words.bounds[:-1])
    candidate_words = words.where(words.spread(seeds_by_text.sizes() > 0))
    return {
        "words": candidate_words.with_values(
            candidate_words.values.astype(np.int32)
        ).to_arrow(),
        "seeds": seeds_by_text.to_arrow(),
        "positions": seeds_by_text.with_values(positions).to_arrow(),
    }


def _explode_seeds(texts: DataFrame, key: str, position: str) -> DataFrame:
    exploded = texts.select(key, F.inline(F.arrays_zip("seeds", "positions")))
    return exploded.toDF(key, "seed", position)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter as 64-bit words, double hashing each seed's halves as low + k * high."""
    num_bits = min(
        1 << (max(seeds.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    low = F.col("seed").bitwiseAND(num_bits - 1)
    high = F.shiftright("seed", 32)
    probes = F.array(
        *((low + k * high).bitwiseAND(num_bits - 1) for k in range(_BLOOM_NUM_HASHES))
    )
    bit_positions = seeds.select(F.explode(probes).alias("bit")).withColumn(
        "word", F.shiftright("bit", 6)
    )
    set_bits = F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    nonzero_words = summarize(bit_positions, "word", bits=set_bits).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for k in range(_BLOOM_NUM_HASHES):
        bit = (seeds + k * (seeds >> 32)) & (64 * len(bloom) - 1)
        hits = np.flatnonzero(bloom[bit >> 6] >> (bit & 63) & 1)
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _verify_overlap(rule: OverlapRule) -> Column:
    """Compare ``words`` with the item ``wanted`` at ``shift``; return an array of 0 or 1 overlaps."""
    shift = F.col("shift")
    item_word_count = F.size("wanted")
    match_offset = F.least(item_word_count, F.lit(rule.matches)) - 1
    aligned_positions = F.transform(
        "wanted", lambda word, i: F.when(F.get("words", shift + i) == word, shift + i)
    )

    def build_overlap(matches: Column) -> Column:
        starts = F.filter(
            matches, lambda pos, i: F.get(matches, i + match_offset) - pos < rule.window
        )
        ends = F.filter(
            matches, lambda pos, i: pos - F.get(matches, i - match_offset) < rule.window
        )
        return F.struct(
            F.array_min(starts).alias("first_word"),
            F.array_max(ends).alias("last_word"),
            F.size(matches).alias("matched_words"),
            item_word_count.alias("item_words"),
        )

    candidates = F.array(let(F.array_compact(aligned_positions), build_overlap))
    return F.filter(candidates, lambda candidate: candidate["first_word"].isNotNull())
