"""Per-task operations on blocks of the sparse document-by-shingle incidence matrix."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.ragged import (
    Ragged,
    to_code_points,
    hash_windows,
    hash_words,
    run_starts,
    group_by_runs,
    hash_int64,
)
from lendloom.llm.tasks import chunk_texts

# Target number of non-zero entries per matrix block.
BLOCK_ENTRIES = 1 << 20

# The low bits of a column's rank hold its cell id.
CELL_BITS = 40
CELL_MASK = (1 << CELL_BITS) - 1

# Columns with over _SPARSE_ROWS rows in a block are multiplied as dense strips _STRIP_COLUMNS wide.
_SPARSE_ROWS = 16
_STRIP_COLUMNS = 1024


def shingle_sets(texts: Sequence[str], width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes, which form its row of the matrix."""
    chars = to_code_points(texts)
    codes = chars.values
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    lowercased = np.where(
        (codes >= ord("A")) & (codes <= ord("Z")), codes | 0x20, codes
    )
    words = hash_words(chars.with_values(lowercased), ~is_whitespace)
    hashes, is_complete = hash_windows(words, range(width))
    shingles = words.with_values(hashes).where(is_complete | (words.positions() == 0))
    for start, end in pairwise(shingles.bounds):
        shingles.values[start:end].sort()
    return shingles.where(run_starts(shingles.rows(), shingles.values))


def hash_sets(sets: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each set. Identical sets have the same hash."""
    return sets.with_values(hash_int64(sets.values)).reduce(np.add)


def to_32bit_keys(shingles: np.ndarray) -> np.ndarray:
    """Return the high 32 bits of each shingle hash, used as its key within a column block."""
    return (shingles >> 32).astype(np.int32)


def rank_columns(frequencies: np.ndarray, min_set_keys: np.ndarray) -> np.ndarray:
    """Rank columns by the bit length of their frequency, then by their minimum set key."""
    bit_lengths = np.frexp(frequencies)[1].astype(np.int64)
    return (
        (bit_lengths << CELL_BITS)
        + (min_set_keys >> (64 - CELL_BITS))
        + (1 << (CELL_BITS - 1))
    )


def iter_row_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Ragged]:
    """Yield the shingle sets of a task's texts in blocks of about ``BLOCK_ENTRIES`` entries."""
    values, sizes = [], []
    for batch in batches:
        for texts in chunk_texts(batch["text"]):
            sets = shingle_sets(texts.to_pylist(), width)
            values.append(sets.values)
            sizes.append(sets.sizes())
            if sum(map(len, values)) >= BLOCK_ENTRIES:
                yield Ragged.of(np.concatenate(values), np.concatenate(sizes))
                values, sizes = [], []
    if values:
        yield Ragged.of(np.concatenate(values), np.concatenate(sizes))


def find_repeated_columns(sets: Ragged, min_rows: int) -> pa.RecordBatch:
    """Return the frequency and minimum set key of columns in at least ``min_rows`` block rows."""
    order = np.argsort(sets.values)
    shingles = sets.values[order]
    columns = group_by_runs(sets.spread(hash_sets(sets))[order], shingles)
    column_stats = {
        "shingle": shingles[columns.bounds[:-1]],
        "frequency": columns.sizes(),
        "leader": columns.reduce(np.minimum),
    }
    return pa.record_batch(column_stats).filter(columns.sizes() >= min_rows)


def partition_by_column(
    sets: Ragged, mask: np.ndarray, num_column_blocks: int
) -> pa.RecordBatch:
    """Deduplicate a row block's sets and emit the selected entries, one record per column block."""
    keys = hash_sets(sets)
    is_first_occurrence = np.zeros(len(keys), bool)
    is_first_occurrence[np.unique(keys, return_index=True)[1]] = True
    selected = np.flatnonzero(mask & sets.spread(is_first_occurrence))
    block_ids = sets.values[selected] % num_column_blocks
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(num_column_blocks)), kind="stable"
    )
    selected = selected[order]
    block_ids = block_ids[order]
    set_keys = group_by_runs(sets.spread(keys)[selected], block_ids)
    return pa.record_batch(
        {
            "block": block_ids[set_keys.bounds[:-1]],
            "columns": set_keys.with_values(
                to_32bit_keys(sets.values[selected])
            ).to_arrow(),
            "set_keys": set_keys.to_arrow(),
        }
    )


def rank_shared_columns(block: pa.Table) -> pa.Table:
    """Count each set's columns per rank in a column block, excluding columns unique to one set."""
    column_keys = pc.list_flatten(block["columns"]).to_numpy()
    order = np.argsort(column_keys)
    entries = group_by_runs(order, column_keys[order])
    shared = order[entries.spread(entries.sizes() > 1)]
    column_keys = column_keys[shared]
    set_keys = pc.list_flatten(block["set_keys"]).to_numpy()[shared]

    order = np.lexsort((set_keys, column_keys))
    order = order[run_starts(column_keys[order], set_keys[order])]
    columns = group_by_runs(set_keys[order], column_keys[order])
    ranks = columns.spread(rank_columns(columns.sizes(), columns.reduce(np.minimum)))
    shared = columns.spread(columns.sizes() > 1)
    set_keys = columns.values[shared]
    ranks = ranks[shared]

    order = np.lexsort((ranks, set_keys))
    groups = group_by_runs(order, set_keys[order], ranks[order])
    starts = order[groups.bounds[:-1]]
    return pa.table(
        {"set_key": set_keys[starts], "rank": ranks[starts], "width": groups.sizes()}
    )


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute ``left @ right.T``, the intersection size of every pair of rows."""
    counts = np.zeros((len(left.bounds) - 1, len(right.bounds) - 1), np.int32)
    (left_columns, left_rows), (right_columns, right_rows) = _sort_by_column(
        left
    ), _sort_by_column(right)
    match_starts = np.searchsorted(right_columns, left_columns)
    match_counts = np.searchsorted(right_columns, left_columns, "right") - match_starts

    sparse_idx = np.flatnonzero(match_counts <= _SPARSE_ROWS)
    for offset in range(match_counts[sparse_idx].max(initial=0)):
        sparse_idx = sparse_idx[match_counts[sparse_idx] > offset]
        np.add.at(
            counts,
            (left_rows[sparse_idx], right_rows[match_starts[sparse_idx] + offset]),
            1,
        )

    dense_columns = left_columns[
        (match_counts > _SPARSE_ROWS) & run_starts(left_columns)
    ]
    for start in range(0, len(dense_columns), _STRIP_COLUMNS):
        strip = dense_columns[start : start + _STRIP_COLUMNS]
        left_strip = _dense_strip(left_columns, left_rows, counts.shape[0], strip)
        right_strip = _dense_strip(right_columns, right_rows, counts.shape[1], strip)
        counts += (left_strip @ right_strip.T).astype(np.int32)
    return counts


def _sort_by_column(block: Ragged) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(block.values)
    return block.values[order], block.rows()[order]


def _dense_strip(
    columns: np.ndarray, rows: np.ndarray, num_rows: int, strip: np.ndarray
) -> np.ndarray:
    span = slice(
        np.searchsorted(columns, strip[0]), np.searchsorted(columns, strip[-1], "right")
    )
    positions = np.searchsorted(strip, columns[span])
    in_strip = strip[positions] == columns[span]
    matrix = np.zeros((num_rows, len(strip)), np.float32)
    matrix[rows[span][in_strip], positions[in_strip]] = 1
    return matrix


def min_required_overlap(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap that meets the Jaccard threshold for each pair of set sizes."""
    ratio = threshold / (1 + threshold)
    min_overlap = np.add.outer(
        left_sizes * ratio.numerator, right_sizes * ratio.numerator
    )
    min_overlap += ratio.denominator - 1
    min_overlap //= ratio.denominator
    return min_overlap


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply two row blocks of a cell and aggregate the links into one row per linked set.

    ``root`` is the representative of the set's connected component within the tile, and ``links``
    is the number of documents it is linked to. Pairs that also share an earlier cell are skipped,
    since that cell handles them.
    """
    side_indices = [
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("left_block", "right_block")
    ]
    left, right = (
        Ragged.from_arrow(tile["shingles"].take(side)) for side in side_indices
    )
    is_linked = overlap_counts(left, right) >= min_required_overlap(
        left.sizes(), right.sizes(), threshold
    )
    is_linked &= side_indices[0][:, None] != side_indices[1]
    earlier_cells = [
        Ragged.from_arrow(tile["earlier_cells"].take(side)) for side in side_indices
    ]
    is_linked &= overlap_counts(*earlier_cells) == 0

    keys = tile["set_key"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    links[side_indices[0]], links[side_indices[1]] = (
        is_linked @ copies[side_indices[1]],
        copies[side_indices[0]] @ is_linked,
    )
    roots = keys.copy()
    for row in np.flatnonzero(is_linked.any(axis=1)):
        linked_roots = np.append(
            roots[side_indices[1][is_linked[row]]], roots[side_indices[0][row]]
        )
        if linked_roots.min() != linked_roots.max():
            roots[np.isin(roots, linked_roots[linked_roots != linked_roots.min()])] = (
                linked_roots.min()
            )
    return pa.table({"set_key": keys, "root": roots, "links": links}).filter(links > 0)
