"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the output of the previous stage, plus the input directory for any other tables
it needs. All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.llm.decontamination import drop_contaminated
from lendloom.llm.jaccard import drop_near_duplicates
from lendloom.llm.jobs import SOURCE_WEIGHTS, word_tokenizer
from lendloom.llm.language import filter_by_language, fit_language_filters
from lendloom.llm.mixing import plan_mix, round_robin_weights
from lendloom.llm.token_files import index_token_files, write_token_files
from lendloom.scratch import materialize, materialize_step, output_folder
from lendloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters."""
    return filter_by_language(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving the corpus size."""
    return plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS)).apply(docs)


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's location and checksum."""
    tokens_dir = f"{output_folder(spark, output_dir)}/tokens"
    write_token_files(docs, tokens_dir, word_tokenizer())
    return index_token_files(spark, tokens_dir)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Token files are written to ``tokens`` under ``output_dir``, or to scratch space if it is unset.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = PIPELINE_STAGES
    for _, stage in filter_stages:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return materialize(pack_stage(spark, docs, sf_dir, output_dir))
