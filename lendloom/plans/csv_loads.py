"""Jobs that ingest CSV deliveries without failing on invalid files or malformed lines.

The input folder contains either the ``csv_lines`` table or the raw files, in one subfolder per
source. Alongside its result, each job writes ``<name>_rejected_files`` with each file's missing
columns, and ``<name>_quarantine`` with the malformed lines and their rejection reasons.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.features.installments import build_installments_features
from lendloom.features.matrix import build_feature_matrix, unpivot_matrix
from lendloom.operators.columns import filter_not_null
from lendloom.operators.grouping import first_per_group
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize, output_folder
from lendloom.session import map_concurrently, run_concurrently
from lendloom.sources import deliveries
from lendloom.sources.schemas import (
    APPLICATION,
    BUREAU,
    CLIENT_ID,
    INSTALLMENTS_PAYMENTS,
    SOURCES,
    Source,
    get_source_by_name,
)
from lendloom.sources.store import publish
from lendloom.sources.tables import read_deliveries


class Delivery:
    """CSV files for the given sources, with each header validated and each line parsed once."""

    def __init__(self, spark: SparkSession, input_dir: str, sources: Sequence[Source]):
        self.spark = spark
        lines = deliveries.filter_by_sources(
            read_deliveries(spark, input_dir), *sources
        )
        self.files = materialize(deliveries.validate_file_headers(lines, sources))
        parse_source = partial(deliveries.parse_lines, lines, self.files)
        self.parsed = dict(zip(sources, map_concurrently(spark, parse_source, sources)))

    def rows(self, source: Source) -> DataFrame:
        """Return a source's valid rows, with its required columns cast to their declared types."""
        return self.parsed[source].rows

    def publish(
        self, result_df: DataFrame, output_dir: str | None, name: str
    ) -> DataFrame:
        """Write a result along with its rejected files and quarantined lines."""
        folder = output_folder(self.spark, output_dir)
        rejected_files = deliveries.get_rejected_files(self.files)
        quarantined_lines = union_by_name(
            parsed.quarantined for parsed in self.parsed.values()
        )
        published_df, _, _ = run_concurrently(
            self.spark,
            lambda: publish(result_df, folder, name),
            lambda: publish(rejected_files, folder, f"{name}_rejected_files"),
            lambda: publish(quarantined_lines, folder, f"{name}_quarantine"),
        )
        return published_df


def typed_table_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: str = BUREAU.name,
) -> DataFrame:
    """Load one source's CSV files into a typed table, with each row's file name and line number."""
    schema = get_source_by_name(source)
    delivery = Delivery(spark, input_dir, [schema])
    return delivery.publish(delivery.rows(schema), output_dir, schema.name)


def csv_installments_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the 10 installment features per client directly from CSV files."""
    delivery = Delivery(spark, input_dir, [INSTALLMENTS_PAYMENTS])
    features = build_installments_features(delivery.rows(INSTALLMENTS_PAYMENTS))
    return delivery.publish(features, output_dir, "csv_installments_features")


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Keep the first application per client, ordered by file name and line number."""
    return first_per_group(
        filter_not_null(applications, CLIENT_ID), CLIENT_ID, deliveries.LINE_KEY
    )


def csv_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the client matrix from CSV files of all six sources and return it in long format."""
    delivery = Delivery(spark, input_dir, SOURCES)
    tables = {source: delivery.rows(source) for source in SOURCES}
    applications = deduplicate_applications(tables[APPLICATION])
    tables[APPLICATION] = materialize(applications.select(*APPLICATION.required))
    matrix = build_feature_matrix(tables)
    return unpivot_matrix(delivery.publish(matrix, output_dir, "csv_feature_matrix"))
