"""Streaming jobs that enrich, score and monitor incoming applications."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import CLIENT_FEATURE_TABLES, FEATURES
from lendloom.features.labels import outcome_aggregates
from lendloom.features.loading import is_up_to_date, load_feature_tables, get_provenance
from lendloom.features.matrix import assemble_matrix
from lendloom.functions.flags import fill_missing_category
from lendloom.models.dataset import pack_features, with_split
from lendloom.models.registry import load_model, with_scores
from lendloom.models.scoring import SCORECARD_MODEL, train_scorecard
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import left_join_all, filter_by_keys
from lendloom.operators.reshape import union_by_name, to_long
from lendloom.scratch import materialize
from lendloom.sources.schemas import APPLICATION, CLIENT_ID, HISTORY_SOURCES
from lendloom.sources.store import Table
from lendloom.sources.tables import read_source
from lendloom.streaming.runner import DEFAULT_BATCH_COUNT, StreamJob

ARRIVAL_COLUMNS = (CLIENT_ID, "decided_at")
WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"
WINDOW_KEY = ("window_start", "name_contract_type")


def join_feature_blocks(blocks: Iterable[DataFrame]) -> DataFrame:
    """Combine the five feature blocks into one row per client with history, adding ``block_count``."""
    feature_aggs = {name: F.max(name) for name in FEATURES}
    return summarize(
        union_by_name(blocks),
        CLIENT_ID,
        **feature_aggs,
        block_count=F.count("*").cast("int")
    )


def _load_or_build_features(job: StreamJob, input_dir: str) -> DataFrame:
    """Load all client features before the stream starts, building them if missing or history changed."""
    table = job.table("client_features")
    if not is_up_to_date(table, input_dir, HISTORY_SOURCES):
        provenance = get_provenance(job.spark, input_dir, HISTORY_SOURCES)
        blocks = load_feature_tables(job.spark, input_dir, *CLIENT_FEATURE_TABLES)
        table.replace(join_feature_blocks(blocks.values()), notes=provenance)
    return table.read()


def enrich_applications(applications_df: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join client features to a batch, first filtering the feature table to the batch's clients."""
    batch_features_df = filter_by_keys(features, applications_df, CLIENT_ID)
    return left_join_all(applications_df, [batch_features_df], CLIENT_ID).fillna(
        0, "block_count"
    )


def stream_application_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Enrich incoming applications with stored client features and return them in long format."""
    job = StreamJob(spark, "stream_application_features", output_dir, batches)
    features_df = _load_or_build_features(job, input_dir)
    applications_df = job.read(input_dir, APPLICATION, ARRIVAL_COLUMNS)
    enriched_df = job.append_batches(
        applications_df, lambda batch_df: enrich_applications(batch_df, features_df)
    )
    return to_long(enriched_df, [*ARRIVAL_COLUMNS, "block_count"], FEATURES)


def stream_default_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Score incoming applications using stored client features and the saved default risk model.

    If the output directory has no model yet, one is trained before the stream starts.
    """
    job = StreamJob(spark, "stream_default_scoring", output_dir, batches)
    features_df = _load_or_build_features(job, input_dir)
    if not Table(spark, job.folder, SCORECARD_MODEL).exists():
        applications_df = read_source(spark, input_dir, APPLICATION)
        matrix_df = assemble_matrix(
            applications_df, [features_df], extra=["decided_at"]
        )
        train_scorecard(materialize(with_split(pack_features(matrix_df))), job.folder)
    model = load_model(spark, job.folder, SCORECARD_MODEL)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        model_input_df = pack_features(enrich_applications(batch_df, features_df))
        return with_scores(model_input_df, model, fallback=None).select(
            *ARRIVAL_COLUMNS, "score"
        )

    return job.append_batches(
        job.read(input_dir, APPLICATION, ARRIVAL_COLUMNS), score_batch
    )


def aggregate_weekly_metrics(applications_df: DataFrame) -> DataFrame:
    """Aggregate volume, outcomes and mean income by 7-day sliding window and contract type.

    No watermark is set, so late data is never dropped. State remains small: one row per day and
    contract type.
    """
    windowed_df = filter_not_null(applications_df, "decided_at").withColumns(
        {
            "window_start": F.window("decided_at", WINDOW_LENGTH, WINDOW_STEP)["start"],
            "name_contract_type": fill_missing_category("name_contract_type"),
        }
    )
    mean_income = F.avg("amt_income_total")
    return summarize(
        windowed_df, WINDOW_KEY, **outcome_aggregates(), mean_income=mean_income
    )


def stream_application_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Monitor application volume, income and class balance by contract type and 7-day sliding window."""
    job = StreamJob(spark, "stream_application_windows", output_dir, batches)
    applications_df = job.read(
        input_dir, APPLICATION, [*APPLICATION.required, "decided_at"]
    )
    return job.upsert(aggregate_weekly_metrics(applications_df), WINDOW_KEY)
