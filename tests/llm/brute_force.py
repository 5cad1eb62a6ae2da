"""Plain Python reference implementations of the corpus operators."""

import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

Rows = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def jaccard_join(rows: Rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Compare all pairs and return each row's ID, shingle count, connected component ID and degree."""
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    min_similarity = Fraction(threshold)
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, component_ids, degrees)
    ]


def find_base_credential_spans(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def has_window_overlap(
    text: str | None, item: str | None, window_size: int = 16, min_matches: int = 13
) -> bool:
    """Return whether any alignment of ``text`` and ``item`` has enough matching words in one window."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    required_matches = min(min_matches, len(item_words))
    positions_by_offset = defaultdict(list)
    for i, doc_word in enumerate(doc_words):
        for j, item_word in enumerate(item_words):
            if doc_word == item_word:
                positions_by_offset[i - j].append(i)
    return len(item_words) >= 7 and any(
        last - first < window_size
        for positions in positions_by_offset.values()
        for first, last in zip(positions, positions[required_matches - 1 :])
    )


def build_token_index(rows: Rows, tokenizer: Tokenizer, end_id: int) -> list[tuple]:
    """Return each row's ID, token offset, token count and checksum, given rows in storage order."""
    index, offset = [], 0
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        index.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    return index
