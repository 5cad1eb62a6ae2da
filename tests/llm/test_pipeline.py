"""End-to-end tests that the corpus pipeline applies every stage and retains clean documents."""

from pathlib import Path

import corpus_pipeline
from lendloom.llm.token_files import index_token_files
from lendloom.operators.reshape import create_local_frame
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text, replace_words
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(777, 30)


def write_input_folder(spark, input_dir: Path, rows: list[tuple]) -> str:
    make_corpus(spark, rows, "lang", "source").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = create_local_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_pipeline_filters_deduplicates_decontaminates_and_mixes(spark, tmp_path, out):
    clean_rows = [
        (i, generate_text(i, 100), "en", "a" if i < 8 else "b") for i in range(12)
    ]
    rejected_rows = [
        (20, "1234 5678", "en", "a"),
        (21, "совсем другой язык", None, "a"),
        (22, generate_text(0, 100), "en", "b"),
        (23, replace_words(generate_text(1, 100), [40]), "en", "b"),
        (
            24,
            f"{generate_text(24, 70)} {replace_words(BENCHMARK_ITEM, [9, 20])}",
            "en",
            "a",
        ),
    ]
    index_df = corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, clean_rows + rejected_rows), out
    )
    doc_ids = [row.doc_id for row in index_df.orderBy("start").collect()]
    # With weights of 1 and 2, "a" is downsampled by half and every "b" document appears twice.
    assert len(set(doc_ids[:4])) == 4 and max(doc_ids[:4]) < 8
    assert doc_ids[4:] == [8, 8, 9, 9, 10, 10, 11, 11]
    assert_same_rows(index_token_files(spark, f"{out}/tokens"), index_df)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (*row, ("en", None)[i % 2], (None, "a")[i % 2])
        for i, row in enumerate(edge_case_rows())
    ]
    index_df = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, rows))
    assert (
        not index_df.isEmpty()
        and index_df.where("doc_id IN (9001, 9002, 9003)").isEmpty()
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).isEmpty()
