"""SimHash fingerprinting and near-duplicate search using native Spark expressions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.documents import let, text_or_empty
from lendloom.operators.grouping import Keys, key_list, summarize
from lendloom.operators.joins import lookup_join
from lendloom.scratch import materialize

BITS = 64
TILE_SIZE = 256

# Texts that share 80% of their five-word shingles are nearly always within Hamming distance 7, but
# only about half are within 3. Using radius + 2 blocks gives 36 tables with 14- or 15-bit keys.
RADIUS = 7
BLOCKS = 9

# A term is a run of letters and digits, or one character of a script written without spaces.
# Listing a-z first lets the most common letters skip the much slower Unicode category checks.
_UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\u30FF\u4E00-\u9FFF"
_TERM = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_UNSPACED_SCRIPTS}]"

# Longer terms are rarer and more informative, so their weight grows with length up to this cap.
_MAX_WEIGHTED_TERM_LENGTH = 12

# Maximum bit length of an array's size, and therefore of a term's count.
_COUNT_BITS = 31


def _extract_weighted_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the sorted index (``place``), ``hash`` and ``weight`` of each distinct term per text.

    The weight is the term's length times the bit length of its count. Terms are exploded because
    Spark uses codegen for these per-row expressions, but would interpret a lambda over the array.
    """
    # Treat a text without letters or digits as a single term, so such texts still hash differently.
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)
    terms = let(
        tokens,
        lambda words: F.when(F.size(words) > 0, words).otherwise(F.array("text")),
    )
    occurrences = texts.select(*keys, F.sort_array(terms).alias("terms")).select(
        "*", F.posexplode_outer("terms").alias("place", "term")
    )

    def differs_at(offset: int) -> Column:
        return ~F.get("terms", F.col("place") + offset).eqNullSafe(F.col("term"))

    # Equal terms are adjacent: a term occurs at most n times if the term at offset n differs.
    count_bits = F.when(differs_at(1), 1)
    for bits in range(2, _COUNT_BITS):
        count_bits = count_bits.when(differs_at(2**bits - 1), bits)
    weight = F.least(
        F.length("term"), F.lit(_MAX_WEIGHTED_TERM_LENGTH)
    ) * count_bits.otherwise(_COUNT_BITS)
    return occurrences.where(differs_at(-1)).select(
        *keys,
        "place",
        F.xxhash64("term").alias("hash"),
        weight.cast("long").alias("weight"),
    )


def compute_fingerprints(docs: DataFrame, keep_cols: Keys = "doc_id") -> DataFrame:
    """Return ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of the text for each input row.

    Each distinct lowercase term adds its weight for the set bits of its hash and subtracts it for
    the others. A fingerprint bit is set if its sum is positive. Null or empty text has fingerprint
    0. Identical texts have identical fingerprints, regardless of other rows. Weights are
    aggregated map-side, so a document's terms are never shuffled.
    """
    col_names = key_list(keep_cols)
    aliases = [f"kept_{i}" for i in range(len(col_names))]
    texts = docs.select(*col_names, F.xxhash64("text"), text_or_empty()).toDF(
        *aliases, "text_key", "text"
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(weight * getbit(hash, {bit})) > sum(weight)), {bit})"
        for bit in range(BITS)
    )
    fingerprints = summarize(
        _extract_weighted_terms(texts, [*aliases, "text_key"]),
        [*aliases, "text_key"],
        fingerprint=F.expr(" | ".join(bit_exprs)),
        rows=F.count_if(F.col("place") == 0).cast("int"),
    )
    repeated = fingerprints.select(
        *aliases, F.explode(F.array_repeat("fingerprint", "rows"))
    )
    return repeated.toDF(*col_names, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return each table's signed key bitmask, one per combination of ``blocks - radius`` blocks.

    Masking is equivalent to permuting these blocks to the front and taking the prefix. Fingerprints
    within the radius differ in at most ``radius`` blocks, so they share a key in at least one table.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"The radius must be below the number of blocks, which is {BITS} at most"
        )
    boundaries = [1 << BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_hamming_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each row's neighbours within the Hamming radius. ``fingerprint`` must be unique.

    Returns ``fingerprint`` and ``neighbours``, an array of matching rows. A fingerprint's neighbours
    may be split across several arrays, but each appears exactly once. Null has no neighbours.

    Large buckets are split into tiles of about ``tile_size`` rows, compared in separate tasks.
    Increasing ``blocks`` gives more tables with smaller buckets. Neither affects the result.

    The tables are never broadcast: each holds every row, but Spark estimates their total size as one.
    """
    masks = F.lit(table_masks(radius, blocks)).cast("array<long>")
    bucket_keys = ["table", "key"]
    entries = (
        fingerprints.where(F.isnotnull("fingerprint"))
        .select(F.struct("*").alias("row"), F.posexplode(masks).alias("table", "mask"))
        .select(
            "row",
            "table",
            F.col("row.fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        )
    )
    collisions = entries.groupBy(*bucket_keys).count().where("count > 1")
    tile_counts = materialize(
        collisions.select(
            *bucket_keys, F.ceil(F.col("count") / tile_size).alias("tiles")
        )
    )
    tiled = lookup_join(
        entries, tile_counts, bucket_keys, "inner", may_broadcast=False
    ).withColumn("tile", F.pmod(F.xxhash64("row.fingerprint"), "tiles"))
    tiles = materialize(
        summarize(tiled, [*bucket_keys, "tile", "tiles"], rows=F.collect_list("row"))
    )
    probes = tiles.select(
        *bucket_keys,
        F.col("rows.fingerprint").alias("probes"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )

    def is_new_neighbour(row: Column) -> Column:
        diff_bits = row["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        key_diffs = F.transform(masks, lambda mask: mask.bitwiseAND(diff_bits))
        first_table = F.array_position(key_diffs, 0) - 1
        return F.bit_count(diff_bits).between(1, radius) & (
            first_table == F.col("table")
        )

    def filter_probes(candidates: Column) -> Column:
        def has_neighbour(probe: Column) -> Column:
            return F.exists(
                candidates,
                lambda x: (hamming_distance(probe, x) <= radius) & (probe != x),
            )

        return F.filter("probes", has_neighbour)

    # Few probes have a neighbour in a given tile, so filter before exploding to limit tile copies.
    tile_pairs = probes.join(tiles.hint("merge"), [*bucket_keys, "tile"])
    matching_probes = let(F.col("rows.fingerprint"), filter_probes)
    exploded = tile_pairs.withColumn("fingerprint", F.explode(matching_probes))
    matches = exploded.select(
        "fingerprint", F.filter("rows", is_new_neighbour).alias("neighbours")
    )
    return matches.where(F.size("neighbours") > 0)


def with_neighbour_stats(
    fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Add or replace near-duplicate statistics on rows with ``doc_id`` and ``fingerprint``.

    ``n_near`` counts the other rows within the radius, including exact copies and duplicate rows.
    ``first_near_id`` is the minimum id among those and the row itself. Both are null if the
    fingerprint is null. Fingerprints are deduplicated before the search.
    """
    groups = materialize(
        summarize(
            fingerprints, "fingerprint", copies=F.count("*"), first_id=F.min("doc_id")
        )
    )
    neighbour_totals = find_hamming_neighbours(groups, radius, blocks).select(
        "fingerprint",
        F.aggregate("neighbours.copies", F.lit(0).cast("long"), lambda acc, x: acc + x),
        F.array_min("neighbours.first_id"),
    )
    aggregations = {"n_near": F.sum("copies") - 1, "first_near_id": F.min("first_id")}
    stats = materialize(
        summarize(groups.union(neighbour_totals), "fingerprint", **aggregations)
    )
    base_df = fingerprints.drop(*aggregations)
    joined = lookup_join(base_df, stats, "fingerprint", may_broadcast=False)
    return joined.select(*base_df.columns, *aggregations)
