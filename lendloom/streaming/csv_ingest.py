"""Exactly-once streaming ingestion of CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from lendloom import filesystem
from lendloom.operators.joins import filter_by_keys
from lendloom.scratch import materialize
from lendloom.session import run_concurrently
from lendloom.sources import csv_files, deliveries
from lendloom.sources.schemas import (
    CLIENT_ID,
    CONTRACT_ID,
    CSV_LINES,
    POS_CASH_BALANCE,
    Source,
    get_source_by_name,
)
from lendloom.sources.tables import find_table, locate_source, read_deliveries
from lendloom.streaming.runner import DEFAULT_BATCH_COUNT, StreamJob, Transform


def _read_file_stream(
    job: StreamJob, input_dir: str, source: Source
) -> tuple[DataFrame, Transform]:
    """Return a stream batched by whole files and a transform from a batch to its numbered lines."""
    if table_path := find_table(job.spark, input_dir, CSV_LINES.name):
        version = filesystem.fingerprint_path(job.spark, table_path)
        lines = deliveries.filter_by_sources(
            read_deliveries(job.spark, input_dir), source
        )
        file_stream = job.replay(
            lines.groupBy("file_name").count(), "file_names", version
        )
        return file_stream, lambda batch: filter_by_keys(lines, batch, "file_name")
    landing_path = locate_source(job.spark, input_dir, source)
    file_count = len(csv_files.scan_text(job.spark.read, landing_path).inputFiles())
    text_stream = csv_files.scan_text(job.reader(file_count), landing_path)
    return text_stream, lambda batch: csv_files.number_lines(batch, input_dir)


def _get_delivery_columns(source: Source) -> list[str]:
    """Return the schema columns a file can contain, IDs first. Timestamps are added on arrival."""
    columns = [
        name
        for name, data_type in source.columns.items()
        if data_type != "timestamp_ntz"
    ]
    return sorted(columns, key=lambda name: name not in (CLIENT_ID, CONTRACT_ID))


def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    source: str = POS_CASH_BALANCE.name,
) -> DataFrame:
    """Append a source's incoming CSV files to a typed table; missing optional columns are null.

    Rejected files and malformed lines are written to side tables with a reason and do not fail
    the stream.
    """
    job = StreamJob(spark, f"ingested_{source}", output_dir, batches)
    schema = get_source_by_name(source)
    file_stream, get_lines = _read_file_stream(job, input_dir, schema)
    output_table = job.table()
    rejected_table = job.table("rejected_files")
    quarantine_table = job.table("quarantine")

    def parse_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        lines = get_lines(batch)
        header_checks = materialize(deliveries.validate_file_headers(lines, [schema]))
        parsed = deliveries.parse_lines(
            lines, header_checks, schema, _get_delivery_columns(schema)
        )
        return (
            parsed.rows,
            deliveries.get_rejected_files(header_checks),
            parsed.quarantined,
        )

    def ingest_batch(batch: DataFrame, label: str) -> None:
        valid_rows, rejected_files, quarantined_lines = parse_batch(batch)
        run_concurrently(
            spark,
            lambda: output_table.append(valid_rows, label),
            lambda: rejected_table.append(rejected_files, label),
            lambda: quarantine_table.append(quarantined_lines, label),
        )

    job.for_each_batch(file_stream, ingest_batch)
    return job.result(output_table, file_stream, lambda batch: parse_batch(batch)[0])
