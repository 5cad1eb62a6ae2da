"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A be the incidence matrix with one row per distinct shingle set and one column per shingle. The
entries of A times its transpose are the intersection sizes. Prefix filtering determines which
blocks of that product can contain a link (a pair meeting the threshold); only those are computed:

1. Columns are ranked from rare to frequent by their counts in the whole corpus.
2. A set of n shingles shares at least t * n with any match at threshold t. Their first common
   column therefore has t * n columns at or after it, which puts it in the *prefix* of both sets.
3. Every column belongs to a *cell*, a bucket keyed by the minimum key of the sets containing it.
   Each set is assigned to the cells of its prefix columns. Most sets have only unique columns in
   their prefix and are assigned to none.
4. Each cell is split into row blocks of bounded size. One task multiplies two blocks (a *tile*),
   discards pairs below the overlap their sizes require, and emits a spanning forest of the rest.

Pairs are never materialized as rows, and exact duplicates cost no more than one document. Counting
the links among k distinct near-duplicates takes O(k^2) steps, spread over many tasks. Finding their
connected component is cheaper: the blocks of a large cell are first multiplied along a tree, and
only the sets left outside the cell's largest component are then compared with all the others.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm import incidence
from lendloom.llm.components import find_connected_components
from lendloom.llm.documents import join_to_corpus, row_key, unique_column_name
from lendloom.llm.ragged import run_starts
from lendloom.llm.tasks import Batches, map_batches, map_groups, text_udf
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Frequent columns are ranked from a broadcast table to avoid skewed column blocks. They must reach
# a minimum count in some row block and overall, and a share of the total that caps their number.
_FREQUENT_IN_BLOCK = 3
_FREQUENT_IN_CORPUS = 32
_MAX_FREQUENT_COLUMNS = 1 << 19

_MIN_COLUMN_BLOCKS = 64
_MAX_BLOCK_ROWS = 2048

# A cell with more row blocks than this is considered large.
_FEW_BLOCKS = 4


class _FrequentColumnIndex(NamedTuple):
    shingles: np.ndarray
    ranks: np.ndarray

    def rank_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the rank of each shingle, or 0 if it is not frequent."""
        if not len(self.shingles):
            return np.zeros_like(shingles)
        positions = np.searchsorted(self.shingles, shingles) % len(self.shingles)
        return np.where(self.shingles[positions] == shingles, self.ranks[positions], 0)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    block_entries: int = incidence.BLOCK_ENTRIES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``n_links`` (the number of other rows directly linked to it).
    If ``count_links`` is false, ``n_links`` is omitted and large clusters are much cheaper.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle forms
    a single shingle. Null or blank texts have no shingles and no links. Identical rows count as
    duplicates, rows that only share an id are separate documents, and null ids are ignored when
    taking the minimum. Other columns are ignored. Shingles and sets are compared by 64-bit hashes.
    ``block_entries`` limits per-task memory and does not affect the result.
    """
    rows = _assign_components(
        docs, shingle_words, threshold, count_links, block_entries
    )
    return rows.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_join`` component, preserving all columns.

    Rows with no words are always kept.
    """
    rows = _assign_components(
        docs, shingle_words, threshold, False, incidence.BLOCK_ENTRIES
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    linked_rows = materialize(
        summarize(
            rows.where("n_links > 0"),
            ["root", "row_key"],
            repeats=F.count("*"),
            has_least_id=F.max(has_min_id),
        )
    )
    canonical_rows = summarize(
        linked_rows.where("has_least_id"),
        "root",
        row_key=F.min("row_key"),
        repeats=F.min_by("repeats", "row_key"),
    )
    keys_to_drop = linked_rows.select("row_key").join(
        canonical_rows.where("repeats = 1"), "row_key", "left_anti"
    )
    deduped_docs = join_to_corpus(docs, row_key(), keys_to_drop, "left_anti")
    duplicate_keys = canonical_rows.where("repeats > 1").select("row_key")
    if duplicate_keys.count() == 0:
        return deduped_docs
    key_col = unique_column_name(docs, "_row_key")
    duplicate_docs = join_to_corpus(
        docs, row_key(), duplicate_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return deduped_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))


def _assign_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool, block_entries: int
) -> DataFrame:
    """Assign each row a component. Without ``count_links``, only ``n_links > 0`` is meaningful."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select("doc_id", "text")
    frequent_index = _broadcast_frequent_columns(docs, width)
    rows = materialize(_compute_set_metadata(docs, width, bound, frequent_index))
    sets = materialize(
        summarize(
            rows.where("n_shingles > 0"),
            ["set_key", "n_shingles", "ranked_last", "frequent_cells"],
            copies=F.count("*"),
            first_id=F.min("doc_id"),
            row_key=F.min("row_key"),
        )
    )
    cells = materialize(_assign_prefix_cells(docs, sets, width, bound, frequent_index))
    members = materialize(_filter_shared_cells(cells, block_entries))
    links = _multiply_blocks(
        docs, _plan_initial_tiles(members, count_links), width, bound
    )
    roots = _find_set_roots(links)
    large_cell_members = members.where(F.col("blocks") > _FEW_BLOCKS)
    if not count_links and large_cell_members.count():
        remaining_tiles = _plan_remaining_tiles(
            large_cell_members, roots, block_entries
        )
        new_links = _multiply_blocks(docs, remaining_tiles, width, bound)
        links = links.union(new_links)
        roots = _find_set_roots(union_by_name([roots, new_links]))

    linked_sets = materialize(
        sets.join(roots, "set_key", "left")
        .join(summarize(links, "set_key", links=F.sum("links")), "set_key", "left")
        .select(
            "set_key",
            "first_id",
            F.coalesce("root", "set_key").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    component_ids = materialize(
        summarize(linked_sets, "root", component_id=F.min("first_id"))
    )
    labelled_rows = lookup_join(
        rows, lookup_join(linked_sets, component_ids, "root"), "set_key"
    )
    return labelled_rows.fillna({"n_links": 0}).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _broadcast_frequent_columns(docs: DataFrame, width: int) -> Broadcast:
    """Broadcast ranks of columns frequent in row blocks. The rest are counted per column block."""

    def count_repeated_columns(batches: Batches) -> Batches:
        for sets in incidence.iter_row_blocks(batches, width):
            yield incidence.find_repeated_columns(sets, _FREQUENT_IN_BLOCK)

    partial_counts = map_batches(
        docs.select("text"),
        count_repeated_columns,
        "shingle long, frequency long, leader long",
    )
    totals = summarize(
        partial_counts, "shingle", frequency=F.sum("frequency"), leader=F.min("leader")
    )
    totals = materialize(totals.where(F.col("frequency") >= _FREQUENT_IN_CORPUS))
    num_entries = totals.agg(F.sum("frequency")).first()[0] or 0
    table = totals.where(
        F.col("frequency") > num_entries // _MAX_FREQUENT_COLUMNS
    ).toArrow()
    shingles, frequencies, min_set_keys = (
        column.to_numpy()
        for column in table.take(pc.sort_indices(table["shingle"])).columns
    )
    ranks = incidence.rank_columns(frequencies, min_set_keys)
    return docs.sparkSession.sparkContext.broadcast(
        _FrequentColumnIndex(shingles, ranks)
    )


def _compute_set_metadata(
    docs: DataFrame, width: int, bound: Fraction, frequent_index: Broadcast
) -> DataFrame:
    """Compute each row's set key, set size, cells of frequent prefix columns and ``ranked_last``.

    ``ranked_last`` counts the frequent columns, plus any whose 32-bit key collides within the set.
    """

    def compute_metadata(texts: list[str]) -> dict:
        sets = incidence.shingle_sets(texts, width)
        ranks = frequent_index.value.rank_of(sets.values)
        frequent = sets.with_values(ranks).where(ranks > 0)
        ranks = frequent.values[np.lexsort((frequent.values, frequent.rows()))]
        suffix_size = frequent.spread(frequent.sizes()) - frequent.positions()
        in_prefix = (
            suffix_size * bound.denominator
            >= frequent.spread(sets.sizes()) * bound.numerator
        )
        cells = frequent.with_values(ranks & incidence.CELL_MASK)
        is_collision = ~run_starts(sets.rows(), incidence.to_32bit_keys(sets.values))
        return {
            "set_key": incidence.hash_sets(sets),
            "n_shingles": sets.sizes(),
            "ranked_last": frequent.sizes() + sets.count(is_collision),
            "frequent_cells": cells.where(
                in_prefix & run_starts(frequent.rows(), ranks)
            ).to_arrow(),
        }

    schema = (
        "set_key long, n_shingles long, ranked_last long, frequent_cells array<long>"
    )
    metadata = text_udf(docs.sparkSession, compute_metadata, schema)("text").alias(
        "set"
    )
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), metadata)
    return keyed_docs.select("doc_id", "row_key", "set.*")


def _assign_prefix_cells(
    docs: DataFrame,
    sets: DataFrame,
    width: int,
    bound: Fraction,
    frequent_index: Broadcast,
) -> DataFrame:
    """Return one row per set and ``cell`` for sets that share a prefix column with another set."""
    num_entries = sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    num_column_blocks = max(
        _MIN_COLUMN_BLOCKS, num_entries // (2 * incidence.BLOCK_ENTRIES)
    )

    def partition_rare_columns(batches: Batches) -> Batches:
        for block in incidence.iter_row_blocks(batches, width):
            is_rare = frequent_index.value.rank_of(block.values) == 0
            yield incidence.partition_by_column(block, is_rare, num_column_blocks)

    rare_entries = map_batches(
        docs.select("text"),
        partition_rare_columns,
        "block long, columns array<int>, set_keys array<long>",
    )
    shared_columns = map_groups(
        rare_entries,
        ["block"],
        incidence.rank_shared_columns,
        "set_key long, rank long, width long",
    )
    suffix_window = Window.partitionBy("set_key").orderBy(F.desc("rank"))
    suffix_size = F.col("at_or_after") + F.col("ranked_last")
    prefix_columns = (
        shared_columns.withColumn("at_or_after", F.sum("width").over(suffix_window))
        .join(sets.select("set_key", "n_shingles", "ranked_last"), "set_key")
        .where(suffix_size * bound.denominator >= F.col("n_shingles") * bound.numerator)
    )
    cell = F.col("rank").bitwiseAND(incidence.CELL_MASK)
    rare_cells = summarize(prefix_columns, "set_key", rare_cells=F.collect_set(cell))
    cells = F.array_union(F.coalesce("rare_cells", "frequent_cells"), "frequent_cells")
    return (
        sets.join(rare_cells, "set_key", "left")
        .select("set_key", "row_key", "n_shingles", "copies", cells.alias("cells"))
        .select(
            "set_key",
            "row_key",
            "n_shingles",
            "copies",
            F.explode("cells").alias("cell"),
        )
    )


def _required_block_count(block_entries: int) -> Column:
    """Return an aggregate for the number of row blocks needed to meet the entry and row limits."""
    padded_entries = F.sum(
        F.greatest("n_shingles", F.lit(block_entries // _MAX_BLOCK_ROWS))
    )
    return F.least(F.ceil(padded_entries / block_entries), F.count("*"))


def _filter_shared_cells(cells: DataFrame, block_entries: int) -> DataFrame:
    """Keep the members of cells with multiple sets, adding the cell's block count as ``blocks``."""
    sizes = summarize(
        cells, "cell", sets=F.count("*"), blocks=_required_block_count(block_entries)
    )
    return lookup_join(
        cells, materialize(sizes.where("sets > 1").drop("sets")), "cell", "inner"
    )


def _plan_initial_tiles(members: DataFrame, all_tiles: bool) -> DataFrame:
    """Assign each member a ``block`` and its ``partners``: all blocks, or its tree neighbours."""
    block = F.pmod("set_key", "blocks")
    last_block = F.col("blocks") - 1
    tree_neighbours = F.array_distinct(
        F.array(block, F.shiftright(block, 1), 2 * block, 2 * block + 1)
    )
    use_all_pairs = F.lit(all_tiles) | (F.col("blocks") <= _FEW_BLOCKS)
    partners = F.when(use_all_pairs, F.sequence(F.lit(0), last_block)).otherwise(
        F.filter(tree_neighbours, lambda partner: partner <= last_block)
    )
    return members.withColumns({"block": block, "partners": partners})


def _plan_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_entries: int
) -> DataFrame:
    """Assign blocks and partners for all pairs in a cell except those within its largest component.

    Sets outside that component fill the first ``loose_blocks`` blocks, which pair with every block.
    """
    member_roots = members.join(roots, "set_key", "left")
    member_roots = materialize(
        member_roots.withColumn("root", F.coalesce("root", "set_key"))
    )
    sizes = member_roots.groupBy("cell", "root").count()
    largest_components = materialize(
        summarize(sizes, "cell", main=F.max(F.struct("count", "root"))["root"])
    )
    joined = lookup_join(member_roots, largest_components, "cell")
    is_unmerged = F.col("root") != F.col("main")
    unmerged_cells = summarize(
        joined.where(is_unmerged),
        "cell",
        loose_blocks=_required_block_count(block_entries),
    )

    unmerged_blocks = F.col("loose_blocks")
    main_blocks = F.col("blocks")
    block = F.when(is_unmerged, F.pmod("set_key", unmerged_blocks)).otherwise(
        unmerged_blocks + F.pmod("set_key", main_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_unmerged, unmerged_blocks + main_blocks).otherwise(unmerged_blocks)
        - 1,
    )
    pending_members = lookup_join(
        joined, materialize(unmerged_cells), "cell", "inner", keys_from=member_roots
    )
    return pending_members.withColumns({"block": block, "partners": partners})


def _find_set_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links.select("set_key", "root")).toDF(
        "set_key", "root"
    )


def _multiply_blocks(
    docs: DataFrame, placed: DataFrame, width: int, bound: Fraction
) -> DataFrame:
    """Replicate each row block to one tile per partner block and materialize the tiles' links."""

    def build_matrix_rows(texts: list[str]) -> dict:
        sets = incidence.shingle_sets(texts, width)
        return {"set_key": incidence.hash_sets(sets), "shingles": sets.to_arrow()}

    def find_links(tile: pa.Table) -> pa.Table:
        return incidence.link_tile(tile, bound)

    assignments = F.sort_array(F.collect_list(F.struct("cell", "block", "partners")))
    members = materialize(
        summarize(placed, ["set_key", "row_key", "copies"], places=assignments)
    )
    shingle_udf = text_udf(
        docs.sparkSession, build_matrix_rows, "set_key long, shingles array<long>"
    )
    candidate_docs = join_to_corpus(
        docs, row_key(), members.select("row_key"), "left_semi"
    )
    rows = (
        candidate_docs.select(shingle_udf("text").alias("set"))
        .select("set.*")
        .dropDuplicates(["set_key"])
    )
    tiles = (
        members.join(rows, "set_key")
        .select("*", F.posexplode("places").alias("earlier", "place"))
        .withColumn("partner", F.explode("place.partners"))
        .select(
            "set_key",
            "copies",
            "shingles",
            "place.cell",
            "place.block",
            F.slice("places.cell", 1, "earlier").alias("earlier_cells"),
            F.least("place.block", "partner").alias("left_block"),
            F.greatest("place.block", "partner").alias("right_block"),
        )
    )
    tile_keys = ["cell", "left_block", "right_block"]
    return materialize(
        map_groups(tiles, tile_keys, find_links, "set_key long, root long, links long")
    )
