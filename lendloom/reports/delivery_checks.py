"""Validation checks to run on delivered files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions import csv_text
from lendloom.functions.aggregates import total
from lendloom.functions.numeric import parse_double, parse_integer
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import create_local_frame
from lendloom.scratch import materialize
from lendloom.sources import deliveries
from lendloom.sources.dictionaries import parse_dictionary_records, get_first_entries
from lendloom.sources.schemas import BUREAU_BALANCE, SOURCES, Source
from lendloom.sources.tables import read_deliveries, read_dictionary_files


def required_columns_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each delivered file's header against its source's required columns."""
    files = deliveries.validate_file_headers(read_deliveries(spark, input_dir))
    return files.select(
        "file_name", "source", "accepted", "missing_columns", "data_lines"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type from all its values and count its nulls, per file."""
    files = materialize(deliveries.extract_file_headers(lines)).withColumn(
        "accepted", F.lit(True)
    )
    records = deliveries.parse_accepted_records(lines, files, width=F.size("header"))
    fields = (
        records.withColumn("index", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("text", csv_text.get_field("fields", "index"))
        .withColumn("text", csv_text.token_to_null("text"))
    )
    column_stats = summarize(
        fields,
        ["file_name", "index"],
        inferred_type=csv_text.inferred_type("text"),
        record_count=F.count("*"),
        null_count=F.count_if(F.isnull("text")),
    )
    empty_file_defaults = {
        "inferred_type": "string",
        "record_count": 0,
        "null_count": 0,
    }
    position = (F.col("index") + 1).alias("position")
    return (
        files.select("file_name", F.posexplode("header").alias("index", "column_name"))
        .join(column_stats, ["file_name", "index"], "left")
        .fillna(empty_file_defaults)
        .select("file_name", position, "column_name", *empty_file_defaults)
    )


def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each delivered file's schema from all its values to detect schema drift."""
    return infer_column_types(read_deliveries(spark, input_dir))


def _numeric_columns(source: Source) -> Column:
    """Return the header name and data type of each source column that is parsed as a number."""
    numeric_types = {
        name: data_type
        for name, data_type in source.required.items()
        if data_type != "string"
    }
    if source is BUREAU_BALANCE:
        # The status is stored as a string, but the feature builders parse it as a number.
        numeric_types["status"] = "double"
    return F.lit(
        [[name.upper(), data_type] for name, data_type in numeric_types.items()]
    )


def _numeric_layout() -> Column:
    """Return the name, data type and header index of each numeric column in a validated file."""
    numeric_columns = F.coalesce(
        *(
            F.when(F.col("source") == source.name, _numeric_columns(source))
            for source in SOURCES
        )
    )
    return F.transform(
        numeric_columns,
        lambda column: F.struct(
            column[0].alias("column_name"),
            column[1].alias("data_type"),
            csv_text.column_index("header", column[0]).alias("index"),
        ),
    )


def coercion_counts(lines: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per source and numeric column."""
    files = materialize(deliveries.validate_file_headers(lines))
    records = deliveries.parse_accepted_records(
        lines, files, source=F.col("source"), layout=_numeric_layout()
    )
    data_type = F.col("data_type")
    parsed_value = (
        F.when(data_type == "double", parse_double("text"))
        .when(data_type == "int", parse_integer("text", "int"))
        .otherwise(parse_integer("text"))
    )
    fields = (
        records.select("source", "fields", F.inline("layout"))
        .withColumn("text", csv_text.get_field("fields", "index"))
        .withColumn("parsed", F.isnotnull(parsed_value))
        .withColumn("junk", F.when(~F.col("parsed"), csv_text.token_to_null("text")))
    )
    outcome_counts = summarize(
        fields, ["source", "column_name", "parsed", "junk"], fields=F.count("*")
    )
    field_count = F.col("fields")
    is_parsed = F.col("parsed")
    is_coerced = F.isnotnull("junk")
    return summarize(
        outcome_counts,
        ["source", "column_name"],
        missing_count=total(F.when(~is_parsed & ~is_coerced, field_count)),
        parsed_count=total(F.when(is_parsed, field_count)),
        coerced_count=total(F.when(is_coerced, field_count)),
        top_coerced_text=F.min(F.when(is_coerced, F.struct(-field_count, "junk")))[
            "junk"
        ],
    )


def numeric_coercion_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many delivered values are silently coerced to null when parsed as numbers."""
    return coercion_counts(read_deliveries(spark, input_dir))


def encoded_csv_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read data dictionaries delivered as Windows-1252 CSV files, from a table or a directory."""
    return parse_dictionary_records(read_dictionary_files(spark, input_dir))


def dictionary_lookup(
    spark: SparkSession,
    input_dir: str,
    dictionary_dir: str | None = None,
    table: str | None = None,
    column: str | None = None,
) -> DataFrame:
    """Look up the first matching data dictionary entry for each column in the delivered files.

    If ``table`` (e.g. ``bureau``) and ``column`` are given, only that pair is looked up and no
    deliveries are read. Dictionaries are read from ``dictionary_dir``, which defaults to ``input_dir``.
    """
    if (table is None) != (column is None):
        raise ValueError("Give both a table and a column, or neither")
    if table is None:
        files = deliveries.validate_file_headers(read_deliveries(spark, input_dir))
        requested_columns = files.select(
            "source", F.explode("header").alias("column_name")
        ).distinct()
    else:
        lookup_row = (table.removesuffix(".csv"), column)
        requested_columns = create_local_frame(
            spark, [lookup_row], "source string, column_name string"
        )
    entries = get_first_entries(encoded_csv_scan(spark, dictionary_dir or input_dir))
    lookup_keys = requested_columns.withColumn(
        "table_name", F.concat("source", F.lit(".csv"))
    )
    joined = lookup_keys.join(entries, ["table_name", "column_name"], "left").fillna(
        0, "entry_count"
    )
    return joined.select("source", *entries.drop("table_name").columns)
