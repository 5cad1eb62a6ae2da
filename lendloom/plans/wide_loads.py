"""Job that loads all CSV columns, including undeclared ones, and downcasts numeric types."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom import filesystem
from lendloom.functions import csv_text
from lendloom.functions.aggregates import total
from lendloom.functions.naming import quoted
from lendloom.functions.numeric import parse_double, parse_integer
from lendloom.operators.columns import conform
from lendloom.operators.narrowing import downcast_numeric
from lendloom.operators.reshape import union_by_name, aggregate_to_rows
from lendloom.scratch import materialize, output_folder
from lendloom.session import map_concurrently
from lendloom.sources import csv_files, deliveries
from lendloom.sources.csv_tables import read_csv_as_strings
from lendloom.sources.schemas import CSV_LINES, SOURCES, Source
from lendloom.sources.store import publish
from lendloom.sources.tables import find_table, read_deliveries

PROFILE_SCHEMA = (
    "source string, column_name string, loaded_type string, stored_type string, row_count bigint, "
    "null_count bigint, min_value double, max_value double, text_length bigint"
)

_UPPER_CASE = str.maketrans(ascii_lowercase, ascii_uppercase)


def _parse_csv_lines(lines: DataFrame, folder: str, name: str) -> DataFrame | None:
    """Parse lines into one string column per distinct header name, quarantining malformed lines."""
    header = F.transform(
        "header", lambda x: F.translate(x, ascii_lowercase, ascii_uppercase)
    )
    files = deliveries.extract_file_headers(lines).withColumns(
        {"header": header, "accepted": F.lit(True)}
    )
    files = materialize(files)
    publish(
        deliveries.get_quarantined_lines(lines, files), folder, f"{name}_quarantine"
    )
    header_names_df = (
        files.select(F.explode("header").alias("title")).where("title != ''").distinct()
    )
    column_names = sorted(row.title for row in header_names_df.collect())
    if not column_names:
        return None
    indexes = F.array(
        *(csv_text.column_index("header", column) for column in column_names)
    )
    records = deliveries.parse_accepted_records(lines, files, indexes=indexes)
    fields = (
        csv_text.get_field("fields", F.col("indexes")[i])
        for i in range(len(column_names))
    )
    return materialize(
        records.select(*map(csv_text.token_to_null, fields)).toDF(*column_names)
    )


def _read_raw_fields(
    spark: SparkSession, input_dir: str, source: Source, folder: str
) -> DataFrame | None:
    """Read a source as string columns from ``csv_lines``, a delivery folder or a single file."""
    if find_table(spark, input_dir, CSV_LINES.name):
        lines = deliveries.filter_by_sources(read_deliveries(spark, input_dir), source)
        return _parse_csv_lines(lines, folder, source.name)
    path = find_table(spark, input_dir, source.name, *source.aliases)
    if path is None or not csv_files.contains_csv(spark, path):
        return None
    if filesystem.is_directory(spark, path):
        lines = csv_files.read_lines(spark, input_dir, path)
        return _parse_csv_lines(lines, folder, source.name)
    raw_df, quarantined_df = read_csv_as_strings(spark, path)
    publish(quarantined_df, folder, f"{source.name}_quarantine")
    return raw_df.toDF(*(name.translate(_UPPER_CASE) for name in raw_df.columns))


def _lossless_type(text: Column) -> Column:
    """Return an aggregate expression that infers a column's type from all its non-null values."""
    non_null_count = F.count(text)
    return (
        F.when(non_null_count == 0, "string")
        .when(F.count(parse_integer(text)) == non_null_count, "bigint")
        .when(F.count(parse_double(text)) == non_null_count, "double")
        .otherwise("string")
    )


def cast_all_columns(texts: DataFrame, source: Source) -> DataFrame:
    """Cast required columns to their declared types, inferring the others from a full scan."""
    inferred_types = texts.agg(
        *(_lossless_type(F.col(quoted(name))) for name in texts.columns)
    ).first()
    declared_types = {
        name.upper(): "bigint" if data_type == "int" else data_type
        for name, data_type in source.required.items()
    }
    column_types = {
        name: declared_types.get(name, inferred)
        for name, inferred in zip(texts.columns, inferred_types)
    }
    return conform(texts, column_types)


def profile_stored(name: str, loaded_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Profile a table as read back from storage, with one ``PROFILE_SCHEMA`` row per column."""

    def profile_column(
        column: str, loaded_type: str, stored_type: str
    ) -> dict[str, Column]:
        value = F.col(quoted(column))
        is_string = stored_type == "string"
        numeric_value = (F.lit(None) if is_string else value).cast("double")
        return {
            "source": F.lit(name),
            "column_name": F.lit(column),
            "loaded_type": F.lit(loaded_type),
            "stored_type": F.lit(stored_type),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "text_length": (
                total(F.length(value)) if is_string else F.lit(None).cast("bigint")
            ),
        }

    dtype_pairs = zip(loaded_df.dtypes, stored_df.dtypes, strict=True)
    return aggregate_to_rows(
        stored_df,
        [
            profile_column(*loaded_field, stored_type)
            for loaded_field, (_, stored_type) in dtype_pairs
        ],
    )


def csv_profile_and_narrow(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all CSV columns of each source with numeric types downcast; return column profiles.

    A source given as one file, such as ``bureau.csv``, may have line breaks in quoted fields.
    """
    folder = output_folder(spark, output_dir)

    def load_and_profile(source: Source) -> DataFrame:
        raw_df = _read_raw_fields(spark, input_dir, source, folder)
        if raw_df is None:
            return spark.createDataFrame([], PROFILE_SCHEMA)
        loaded_df = cast_all_columns(raw_df, source)
        return profile_stored(
            source.name,
            loaded_df,
            publish(downcast_numeric(loaded_df), folder, source.name),
        )

    return union_by_name(map_concurrently(spark, load_and_profile, SOURCES))
