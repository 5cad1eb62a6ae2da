"""Ragged arrays (variable-length rows in one flat array) and vectorised text hashing."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CODE_POINTS = 0x110000
_CODE_POINT_BITS = 21

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column without nulls."""
        combined = lists.combine_chunks()
        return cls.of(
            combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def sizes(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self.bounds) - 1))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.bounds[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per row to every position in that row."""
        return np.repeat(per_row, self.sizes())

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with new values and the same row offsets."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        non_empty = self.sizes() > 0
        result = np.zeros(len(non_empty), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result


class UnicodeProperties(NamedTuple):
    """Properties of all Unicode characters, indexed by code point."""

    lower: np.ndarray
    is_letter: np.ndarray
    is_letter_or_digit: np.ndarray


@cache
def alphabet() -> UnicodeProperties:
    """Return the Unicode lookup tables, built once per process."""
    lower = np.arange(_CODE_POINTS, dtype=np.uint32)
    chars = lower.copy().view("U1")
    for code in np.flatnonzero(np.char.isupper(chars)):
        lower[code] = ord(chr(code).lower()[0])
    return UnicodeProperties(lower, np.char.isalpha(chars), np.char.isalnum(chars))


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed signed 64-bit hash of each 64-bit integer, stable across processes."""
    mixed = values.view(np.uint64) + np.uint64(_GAMMA)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def to_code_points(texts: Sequence[str]) -> Ragged:
    """Convert texts to code points, padding both ends with a space so words never span texts."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    return Ragged.of(codes, np.array([len(text) + 2 for text in texts]))


def split_words(chars: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return one row per word (a run of true values in ``word_mask``) and each text's word offsets."""
    edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return Ragged.of(chars.values[word_mask], ends - starts), np.searchsorted(
        starts, chars.bounds
    )


def hash_code_points(code_points: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    packed = code_points.positions()
    packed <<= _CODE_POINT_BITS
    packed |= code_points.values
    return hash_int64(code_points.with_values(hash_int64(packed)).reduce(np.add))


def hash_words(chars: Ragged, word_mask: np.ndarray) -> Ragged:
    """Hash the words of each text, where a word is a run of true values in ``word_mask``."""
    words, bounds = split_words(chars, word_mask)
    return Ragged(hash_code_points(words), bounds)


def hash_windows(
    words: Ragged, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the words at ``offsets`` from each word, and whether all are in its text."""
    count = len(words.values)
    remaining = words.spread(words.bounds[1:]) - np.arange(1, count + 1)
    is_complete = remaining >= max(offsets)
    truncated = np.flatnonzero(~is_complete)
    padded = np.concatenate([words.values, np.zeros(max(offsets), np.int64)])
    hashes = np.zeros(count, np.int64)
    for offset, weight in zip(offsets, hash_int64(np.array(offsets, np.int64)) | 1):
        term = padded[offset : offset + count] * weight
        term[truncated[remaining[truncated] < offset]] = 0
        hashes += term
    return hashes, is_complete


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of rows that are equal in all ``columns``."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def group_by_runs(values: np.ndarray, *keys: np.ndarray) -> Ragged:
    """Group values into one row per run of equal keys."""
    return Ragged(values, np.append(np.flatnonzero(run_starts(*keys)), len(values)))
