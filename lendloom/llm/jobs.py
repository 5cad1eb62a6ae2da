"""Jobs that each apply one corpus operator to a full table in an input directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.llm import simhash
from lendloom.llm.credentials import find_credentials
from lendloom.llm.decontamination import flag_contamination
from lendloom.llm.documents import in_fold
from lendloom.llm.jaccard import jaccard_join
from lendloom.llm.language import identify_languages, fit_language_filters
from lendloom.llm.main_text import extract_main_text
from lendloom.llm.mixing import MAX_EPOCHS, plan_mix, round_robin_weights
from lendloom.llm.quotations import format_threads
from lendloom.llm.token_files import index_token_files, write_token_files
from lendloom.llm.tokenizing import TokenizerSpec
from lendloom.llm.toxicity import MAX_TRAINING_ROWS, fit_toxicity, score_toxicity
from lendloom.scratch import materialize, output_folder
from lendloom.sources.tables import read_table

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

# Kinds of credential findings that are counted individually and included in the checksum.
BASE_KINDS = ("assign", "access", "hex")


def word_tokenizer(tokenizer_dir: str | None = None) -> TokenizerSpec:
    """Load the word-level BPE tokenizer (EOS id 2) from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TokenizerSpec.from_file(path, end_id=2, by_word=True)


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights."""
    docs = read_table(spark, input_dir, "documents")
    return plan_mix(docs, round_robin_weights(*weights), max_epochs=max_epochs).report()


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(spans, ",")


def credential_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the credential spans in each document, with a count for each of ``BASE_KINDS``."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_credentials(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_findings(filter_findings(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third from training."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = in_fold(3, 1)
    labels = read_table(spark, input_dir, "labels").where(~is_held_out)
    scored_docs = score_toxicity(docs, fit_toxicity(docs, labels, max_training_rows))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a fifth from training."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, fit_language_filters(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words replaced."""
    docs = read_table(spark, input_dir, "documents")
    return flag_contamination(docs, read_table(spark, input_dir, "benchmark"))


def threaded_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as messages and as one text, in reply order with quotes removed."""
    return format_threads(read_table(spark, input_dir, "conversations"))


def packed_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Arrow files of token ids, then read them back to build an index."""
    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    docs = read_table(spark, input_dir, "documents")
    write_token_files(docs, tokens_dir, word_tokenizer(tokenizer_dir))
    return index_token_files(spark, tokens_dir)


def document_fingerprints(
    spark: SparkSession,
    input_dir: str,
    radius: int = simhash.RADIUS,
    blocks: int = simhash.BLOCKS,
) -> DataFrame:
    """Compute each document's SimHash and count its neighbours within a Hamming radius."""
    fingerprints = materialize(
        simhash.compute_fingerprints(read_table(spark, input_dir, "documents"))
    )
    return simhash.with_neighbour_stats(fingerprints, radius, blocks)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(
    spark: SparkSession,
    input_dir: str,
    shingle_words: int = 4,
    threshold: float = 0.85,
    count_links: bool = True,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and optionally count its links."""
    docs = read_table(spark, input_dir, "documents")
    return jaccard_join(docs, shingle_words, threshold, count_links)
