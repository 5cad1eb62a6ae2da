"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendloom.llm.ragged import Ragged

# Distinct words cached per process. Once the cache is full, other words are re-encoded each time.
_WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 4096

# A whitespace-sensitive tokenizer encodes this text differently as a whole than word by word.
_PROBE_TEXT = " It's  one,\ttwo\n\n  3 words. "


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition and its end-of-document token id.

    ``by_word`` declares that the tokenizer splits on whitespace and discards it. Each distinct word
    is then encoded only once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> "TokenizerSpec":
        """Load a local tokenizer file. Executors receive its contents and do not need the file."""
        spec = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        encoder = load_encoder(spec)
        probe = pa.array([_PROBE_TEXT])
        if by_word and encoder.word_by_word(probe) != encoder.whole(probe):
            raise ValueError(
                f"White space matters to {path}, so it cannot encode word by word"
            )
        return spec


class Encoder:
    """Encodes full texts with the tokenizer's truncation, padding and special tokens disabled."""

    def __init__(self, spec: TokenizerSpec):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._spec = spec
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(spec.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = pa.uint16() if max_token_id < 1 << 16 else pa.uint32()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(self.id_type))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, with the end-of-document token appended."""
        id_lists = self.word_by_word(texts) if self._spec.by_word else self.whole(texts)
        ids = Ragged.from_arrow(pa.chunked_array([id_lists]))
        return Ragged.of(
            np.insert(ids.values, ids.bounds[1:], self._spec.end_id), ids.sizes() + 1
        )

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a single tokenizer call."""
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(self.id_type))

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating the token ids of its words."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_pylist())
        ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(token_counts, start + np.array(encoding.word_ids, np.int64), 1)
        return Ragged.of(
            np.array(ids, self.id_type.to_pandas_dtype()), token_counts
        ).to_arrow()


@lru_cache(maxsize=1)
def load_encoder(spec: TokenizerSpec) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(spec)
