"""Tests for the corpus jobs on the sample tables."""

import html
import re
import zlib

import pandas as pd
import pytest
from tokenizers import Tokenizer

from lendloom import cli
from lendloom.jobs import discover_jobs
from lendloom.llm import jobs
from tests.llm.brute_force import build_token_index
from tests.llm.corpora import make_corpus, generate_text, replace_words
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    run_sql,
)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def compute_hash_buckets(doc_ids: pd.Series, num_buckets: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.similar_documents, "similar_documents"),
        (jobs.benchmark_contamination, "benchmark_contamination"),
        (jobs.credential_scan, "credential_counts"),
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job, statement):
    expected = run_reference_sql(statement, small_dir)
    assert_same_rows(job(spark, small_dir).select(*expected.column_names), expected)


def test_similar_documents_counts_direct_links(spark, tmp_path):
    text = generate_text(0, 80)
    texts = [
        text,
        replace_words(text, [20]),
        replace_words(text, [20, 60]),
        generate_text(1, 80),
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.similar_documents(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows(result_df, [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)])


def test_source_mix_is_within_one_document_of_each_target(spark, medium_dir):
    report = jobs.source_mix(spark, medium_dir).toPandas()
    by_source = report.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert ((by_source.taken - by_source.target).abs() < by_source["size"]).all()
    assert by_source.target.sum() == pytest.approx(report["size"].sum())


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_dir):
    scores = jobs.toxicity_scores(spark, large_dir).toPandas()
    assert scores.held_out.equals(compute_hash_buckets(scores.doc_id, 3) == 1)
    test_set = scores[scores.held_out].merge(table(large_dir, "labels"))
    assert test_set[test_set.toxic == 1].predicted.mean() > 0.9
    assert test_set[test_set.predicted == 1].toxic.mean() > 0.95


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).toPandas()
    assert predictions.held_out.equals(compute_hash_buckets(predictions.doc_id, 5) == 0)
    test_set = predictions[predictions.held_out].merge(table(medium_dir, "documents"))
    assert (test_set.lang == test_set.lang_pred).mean() > 0.98


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )

    articles = [
        (i, url, extract_article_text(page))
        for i, url, page in table(medium_dir, "pages").values
    ]
    assert_rows(
        jobs.page_texts(spark, medium_dir), [(*row, len(row[2])) for row in articles]
    )


def test_conversations_without_quotes_preserve_turn_order(spark, small_dir):
    threads_df = jobs.threaded_conversations(spark, small_dir).select("conv_id", "text")
    reference_sql = """
        SELECT conv_id, string_agg('<|' || role || '|>' || chr(10) || text, chr(10) ORDER BY turn)
        FROM conversations GROUP BY conv_id"""
    assert_rows(threads_df, collect_rows(run_sql(reference_sql, small_dir)))


def test_cli_runs_packed_tokens_job(spark, small_dir, out):
    parser = cli.build_parser(discover_jobs(jobs))
    args = parser.parse_args(["packed_tokens", "--input", small_dir, "--output", out])
    rows = (
        table(small_dir, "documents").sort_values("doc_id")[["doc_id", "text"]].values
    )
    tokenizer = Tokenizer.from_str(jobs.word_tokenizer().definition)
    assert_rows(cli.run(spark, args), build_token_index(rows, tokenizer, end_id=2))
