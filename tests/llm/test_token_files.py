"""Tests that token files round-trip the exact tokenizer output for each text."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendloom.llm.jobs import word_tokenizer
from lendloom.llm.token_files import TokenShard, index_token_files, write_token_files
from lendloom.llm.tokenizing import TokenizerSpec, load_encoder
from tests.llm.brute_force import build_token_index
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows, stopped_at_write

EDGE_CASE_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85 ́ 'sΣİ1.", "<|endoftext|>", "it", "ll"]


@pytest.fixture(scope="module")
def by_word() -> TokenizerSpec:
    return word_tokenizer()


@pytest.fixture(scope="module")
def byte_level_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(by_word, texts):
    encoder = load_encoder(by_word)
    assert encoder.word_by_word(pa.array(texts)) == encoder.whole(pa.array(texts))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(byte_level_file):
    with pytest.raises(ValueError, match="White space"):
        TokenizerSpec.from_file(byte_level_file, end_id=0, by_word=True)


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, as_if_large, out, by_word
):
    rows = [
        *((i, generate_text(i, i % 40)) for i in range(200, 0, -1)),
        *edge_case_rows(),
    ]
    shards_df = write_token_files(
        make_corpus(spark, rows), out, by_word, 16, sequences_per_batch=5
    )
    assert shards_df.count() > 3
    index = collect_rows(index_token_files(spark, out).orderBy("start"))
    expected = build_token_index(rows, Tokenizer.from_str(by_word.definition), 2)
    without_offsets = [
        sorted(repr((row[0], *row[2:])) for row in entries)
        for entries in (index, expected)
    ]
    assert without_offsets[0] == without_offsets[1]
    assert [row[1] for row in index] == [0, *(row[1] + row[2] for row in index[:-1])]
    assert [row[0] for row in index] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]


def test_shard_supports_zero_copy_random_access(spark, tmp_path, byte_level_file):
    output_dir = str(tmp_path / "token files")
    text = generate_text(1, 200)
    spec = TokenizerSpec.from_file(byte_level_file, end_id=70_000)
    (shard,) = write_token_files(
        make_corpus(spark, [(1, text)]), output_dir, spec, 32, 4
    ).collect()
    token_ids = [*Tokenizer.from_file(byte_level_file).encode(text).ids, 70_000]
    sequences = TokenShard(f"{output_dir}/{shard.file}")
    assert len(sequences) == shard.n_sequences == -(-len(token_ids) // 32)

    allocated_before = pa.total_allocated_bytes()
    (middle_ids, middle_mask), (last_ids, last_mask) = sequences[9], sequences[-1]
    assert (
        pa.total_allocated_bytes() <= allocated_before and not middle_ids.flags.owndata
    )
    assert (
        middle_ids.tolist() == token_ids[9 * 32 : 10 * 32]
        and middle_mask.true_count == 32
    )
    assert (
        len(last_ids) == 32
        and last_ids[last_mask.to_pylist()].tolist()
        == token_ids[32 * (len(sequences) - 1) :]
    )


def test_index_ignores_files_from_interrupted_run(spark, out, by_word):
    write_token_files(make_corpus(spark, [(1, "")]), out, by_word)
    with stopped_at_write("shards"):
        write_token_files(make_corpus(spark, [(2, "")]), out, by_word)
    assert_rows(index_token_files(spark, out).drop("ids_crc32"), [(1, 0, 1)])
    assert write_token_files(make_corpus(spark, []), out, by_word).isEmpty()
    assert index_token_files(spark, out).collect() == []
