"""Detect multi-part credentials made up of an identifier, a secret and an endpoint.

A *strong* match is reported on its own. A *weak* match, such as a user name, an address or a
high-entropy string, is usually harmless and is reported only together with a complementary part.
Parts are linked by an interval join within each scope. No scope spans two documents, so the join
runs as a sort-merge in the task that reads the text, without a shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendloom.llm.tasks import text_udf

MAX_GAP = 300

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# An identifier and an endpoint alone grant no access, so every linked pair includes a secret.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# A scope ends at an INI section header, a separator such as YAML's "---", or two blank lines.
_SCOPE_BREAK = re.compile(
    r"(?m)^[ \t]*(?:\[[\w .\"-]+\]|-{3,}|={3,})[ \t\r]*$|(?:\n[ \t\r]*){2}\n"
)


class CredentialRule(NamedTuple):
    """Detection rule for a credential part. The value is the last capture group or the whole match.

    Matches are leftmost and non-overlapping. Values below ``min_length`` or ``min_entropy`` (bits
    per character) are dropped. The pattern must be compatible with both Python's ``re`` and RE2.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = r"(?i:(password|passwd|secret|token|api_?key))"
_KEY_NAME = (
    r"(?i:(?:secret|access|private|account|auth)[_-]?key|\b(?:pass|pwd|passphrase))"
)
_USER_NAME = r"(?i:user(?:_?name|_?id)?|\blogin|\buid|(?:client|account|app|key)[_-]?(?:s?id|name))"
_HOST_NAME = r"(?i:host(?:_?name)?|server|endpoint)"

# Common credential formats, including the public prefixes of well-known key and token types.
RULES = (
    CredentialRule(
        "assign", SECRET, True, rf"{_SECRET_NAME}{_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)", 6
    ),
    CredentialRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    CredentialRule(
        "prefixed",
        SECRET,
        True,
        r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}",
    ),
    CredentialRule(
        "private_key",
        SECRET,
        True,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*",
    ),
    CredentialRule("url_password", SECRET, False, r"//[^\s:/@]+:([^\s/@]+)@"),
    CredentialRule(
        "passphrase", SECRET, False, rf"""{_SECRET_NAME}{_ASSIGNMENT}([^\s"';,]+)""", 4
    ),
    CredentialRule(
        "key", SECRET, False, rf"""{_KEY_NAME}{_ASSIGNMENT}([^\s"';,]+)""", 4
    ),
    CredentialRule(
        "random", SECRET, False, r"[A-Za-z0-9+/]{32,}={0,2}", min_entropy=4.3
    ),
    CredentialRule(
        "session", IDENTIFIER, False, r"\b(?:ASIA[A-Z0-9]{16}|AC[0-9a-f]{32})\b"
    ),
    CredentialRule(
        "user", IDENTIFIER, False, rf"{_USER_NAME}{_ASSIGNMENT}([\w.@-]+)", 2
    ),
    CredentialRule("url", ENDPOINT, False, r"""\b[a-z][a-z0-9+]{1,20}://[^\s"'<>]+"""),
    CredentialRule("host", ENDPOINT, False, rf"{_HOST_NAME}{_ASSIGNMENT}(\w[\w.:-]+)"),
)

_FINDINGS_SCHEMA = (
    "findings array<struct<start: long, end: long, kind: string, role: string, strong: boolean, "
    "scope: int, linked_to: long>>"
)


class _CredentialPart(NamedTuple):
    start: int
    end: int
    kind: str
    role: str
    strong: bool
    scope: int
    linked_to: int | None = None


class _IntervalIndex:
    """Parts sorted by start offset, for nearest-interval lookup by binary search."""

    def __init__(self) -> None:
        self._parts: list[_CredentialPart] = []
        self._furthest: list[_CredentialPart] = []

    def append(self, part: _CredentialPart) -> None:
        """Add a part. Parts must be appended in order of start offset."""
        self._parts.append(part)
        self._furthest.append(
            max([*self._furthest[-1:], part], key=lambda entry: entry.end)
        )

    def around(self, part: _CredentialPart) -> list[_CredentialPart]:
        """Return the last-ending part that starts before ``part.end`` and the first that does not."""
        next_idx = bisect_left(self._parts, part.end, key=lambda entry: entry.start)
        return (
            self._furthest[max(next_idx - 1, 0) : next_idx]
            + self._parts[next_idx : next_idx + 1]
        )


def _span_distance(left: _CredentialPart, right: _CredentialPart) -> int:
    """Return the number of characters between two parts; negative if they overlap."""
    return max(left.start, right.start) - min(left.end, right.end)


def _entropy(value: str) -> float:
    probabilities = (count / len(value) for count in Counter(value).values())
    return -sum(p * math.log2(p) for p in probabilities)


def _find_candidates(
    text: str, rules: Iterable[CredentialRule]
) -> Iterator[_CredentialPart]:
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= rule.min_length and _entropy(value) >= rule.min_entropy:
                scope = bisect_right(scope_breaks, match.start())
                yield _CredentialPart(
                    *match.span(), rule.kind, rule.role, rule.strong, scope
                )


def _index_by_scope_and_role(
    parts: Iterable[_CredentialPart],
) -> dict[tuple[int, str], _IntervalIndex]:
    index = defaultdict(_IntervalIndex)
    for part in parts:
        index[part.scope, part.role].append(part)
    return index


def _link_candidates(
    candidates: Iterable[_CredentialPart], max_gap: int
) -> Iterator[_CredentialPart]:
    parts = sorted(candidates, key=lambda part: part.start)
    suppression_index = _index_by_scope_and_role(
        part for part in parts if part.strong or part.role == ENDPOINT
    )

    def is_redundant(part: _CredentialPart) -> bool:
        """Return whether a weak secret duplicates a strong one or is a high-entropy URL path."""
        roles = (SECRET, ENDPOINT) if part.kind == "random" else (SECRET,)
        nearby = (
            other
            for role in roles
            for other in suppression_index[part.scope, role].around(part)
        )
        is_covered = any(
            _span_distance(part, other) < 0 and other.end >= part.end
            for other in nearby
        )
        return is_covered and part.role == SECRET and not part.strong

    parts = [part for part in parts if not is_redundant(part)]
    index = _index_by_scope_and_role(parts)
    for part in parts:
        roles = COMPLEMENTARY_ROLES[part.role]
        nearby = [
            other for role in roles for other in index[part.scope, role].around(part)
        ]
        gap, start = min(
            ((_span_distance(part, other), other.start) for other in nearby),
            default=(0, None),
        )
        if start is not None and gap <= max_gap:
            yield part._replace(linked_to=start)
        elif part.strong:
            yield part


def find_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, max_gap: int = MAX_GAP
) -> DataFrame:
    """Add or replace ``findings``: the credential parts in ``text``, sorted by start, then by rule.

    Each finding has a span (``start`` and exclusive ``end``, in code points), ``kind``, ``role``,
    ``strong``, ``scope`` and ``linked_to``: the start offset of the nearest complementary part in
    the same scope, if within ``max_gap`` characters. Findings never include the secret's text.
    All rows are preserved, and null or empty text yields no findings.
    """

    def scan_batch(texts: list[str]) -> dict:
        # Prefilter the rules with RE2, which runs in linear time. Most texts match no rule.
        text_array = pa.array(texts, pa.large_string())
        matches = np.array(
            [pc.match_substring_regex(text_array, rule.pattern) for rule in rules]
        )
        findings = [[] for _ in texts]
        for row in np.flatnonzero(matches.any(axis=0)):
            matched_rules = [
                rule for rule, is_match in zip(rules, matches[:, row]) if is_match
            ]
            findings[row] = list(
                _link_candidates(_find_candidates(texts[row], matched_rules), max_gap)
            )
        return {"findings": findings}

    scan_result = text_udf(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)("text")
    return docs.withColumn("findings", scan_result["findings"])
