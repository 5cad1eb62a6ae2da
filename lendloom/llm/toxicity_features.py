"""Dense text features for the toxicity classifier."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from lendloom.llm.ragged import (
    Ragged,
    alphabet,
    to_code_points,
    hash_code_points,
    split_words,
)

# Common insults and swear words used to seed every lexicon.
SEED_WORDS = """
    asshole bastard bitch bullshit cretin dickhead dumbass fuck fucking idiot idiots imbecile
    moron morons scumbag shit stupid
    arschloch dummkopf scheiße connard merde salope gilipollas idiota imbécil mierda
"""

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself u ur
    du dich dir dein deine euch tu toi ton tes vous votre tú tus usted ustedes vosotros
"""

# Digits and symbols that replace letters in obfuscated words.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
MASKING_CHARS = "@$!*#"

STEM_LENGTH = 5
PROXIMITY_WORDS = 4

# Each threshold defines a density feature over the terms with at least that weight.
WEIGHT_TIERS = (0.2, 0.45, 0.7)

_LEXICON_FEATURES = (
    "top_weight",
    "weight_density",
    *(f"density_{tier}" for tier in WEIGHT_TIERS),
)
FEATURES = (
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in _LEXICON_FEATURES),
    "second_person_rate",
    "aimed_insult_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_word_rate",
    "disguised_insult_rate",
    "log_words",
)


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, with toxicity weights from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, weights: np.ndarray) -> "Lexicon":
        """Build a lexicon from the learned terms plus the seed words, which get weight 1."""
        seed_hashes = _hash_words(SEED_WORDS)
        terms, first_indices = np.unique(
            np.concatenate([seed_hashes, terms]), return_index=True
        )
        return cls(
            terms, np.concatenate([np.ones(len(seed_hashes)), weights])[first_indices]
        )

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, returning 0 for unknown terms."""
        indices = np.searchsorted(self.terms, terms) % len(self.terms)
        return np.where(self.terms[indices] == terms, self.weights[indices], 0.0)


class Terms(NamedTuple):
    """Word hashes for each text, with a stem hash and an obfuscation flag per word."""

    words: Ragged
    stems: np.ndarray
    disguised: np.ndarray


@cache
def _build_char_normalization_table() -> np.ndarray:
    table = alphabet().lower.copy()
    table[[ord(symbol) for symbol in LEETSPEAK_MAP]] = [
        ord(letter) for letter in LEETSPEAK_MAP.values()
    ]
    return table


@cache
def _hash_words(word_list: str) -> np.ndarray:
    return tokenize(to_code_points([word_list])).words.values


def _is_any_of(codes: np.ndarray, symbols: str) -> np.ndarray:
    return np.logical_or.reduce([codes == ord(symbol) for symbol in symbols])


def tokenize(chars: Ragged) -> Terms:
    """Split texts into lowercase words, normalizing ``1d!ot`` and ``idiooot`` to ``idiot``."""
    codes, tables = chars.values, alphabet()
    is_letter = tables.is_letter[codes]
    in_word = tables.is_letter_or_digit[codes]
    in_word |= (
        _is_any_of(codes, MASKING_CHARS) & np.roll(in_word, 1) & np.roll(in_word, -1)
    )
    normalized = _build_char_normalization_table()[codes]
    is_repeated = (
        is_letter & (normalized == np.roll(normalized, 1)) & np.roll(is_letter, 1)
    )
    is_elongated = is_repeated & (np.roll(is_repeated, 1) | np.roll(is_repeated, -1))

    word_chars, offsets = split_words(chars.with_values(normalized), in_word)
    is_elongated = is_elongated[in_word]
    n_symbols = word_chars.count(~is_letter[in_word])
    is_obfuscated = (word_chars.count(is_elongated) > 0) | (
        (n_symbols > 0) & (n_symbols < word_chars.sizes())
    )
    word_chars = word_chars.where(~is_elongated)
    # Invert stem hashes so they do not collide with identically spelled words.
    stems = ~hash_code_points(word_chars.where(word_chars.positions() < STEM_LENGTH))
    return Terms(Ragged(hash_code_points(word_chars), offsets), stems, is_obfuscated)


def _is_near(words: Ragged, is_target: np.ndarray) -> np.ndarray:
    """Return whether each word is within ``PROXIMITY_WORDS`` of a target word in the same text."""
    row_ids = words.rows()
    target_indices = np.flatnonzero(is_target)
    in_window = np.zeros(len(is_target), bool)
    for offset in range(-PROXIMITY_WORDS, PROXIMITY_WORDS + 1):
        indices = np.clip(target_indices + offset, 0, len(is_target) - 1)
        in_window[indices[row_ids[indices] == row_ids[target_indices]]] = True
    return in_window


def dense_features(texts: Sequence[str], lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. Empty texts produce all zeros."""
    chars, tables = to_code_points(texts), alphabet()
    words, stems, is_obfuscated = tokenize(chars)
    n_words = np.maximum(words.sizes(), 1)
    codes = chars.values
    word_weights = lexicon.weigh(words.values)

    columns = []
    for weights in (word_weights, lexicon.weigh(stems)):
        matches = words.with_values(weights).where(weights > 0)
        columns += [matches.reduce(np.maximum), matches.reduce(np.add) / n_words]
        columns += [
            matches.count(matches.values >= tier) / n_words for tier in WEIGHT_TIERS
        ]

    is_insult = word_weights >= WEIGHT_TIERS[1]
    is_second_person = np.isin(words.values, _hash_words(SECOND_PERSON_WORDS))
    is_punctuation = ~tables.is_letter_or_digit[codes] & (codes > ord(" "))
    columns += [
        words.count(is_second_person) / n_words,
        words.count(is_insult & _is_near(words, is_second_person)) / n_words,
        chars.count(tables.lower[codes] != codes) / chars.sizes(),
        chars.count(is_punctuation) / chars.sizes(),
        chars.count(_is_any_of(codes, "!?")) / chars.sizes(),
        words.count(is_obfuscated) / n_words,
        words.count(is_obfuscated & is_insult) / n_words,
        np.log(n_words),
    ]
    return np.column_stack(columns)
