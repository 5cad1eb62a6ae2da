"""Read data dictionaries and look up column descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions import csv_text
from lendloom.operators.grouping import summarize
from lendloom.sources.csv_files import relative_file_name
from lendloom.sources.schemas import COLUMNS_DESCRIPTION, DICTIONARY_FILES, SOURCES

# Maps output column names to the header names in a delivered data dictionary.
DICTIONARY_HEADER = {
    "table_name": "Table",
    "column_name": "Row",
    "description": "Description",
}

# The only byte range in which Windows-1252 and Latin-1 differ.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def decode_windows_1252(column: str) -> Column:
    """Decode a binary column as Windows-1252, replacing undefined bytes with U+FFFD.

    Spark supports this charset only with a session-wide legacy setting, so decode as Latin-1 and
    translate the characters that differ.
    """
    return F.translate(
        F.decode(column, "ISO-8859-1"),
        _WINDOWS_BYTES.decode("latin-1"),
        _WINDOWS_BYTES.decode("cp1252", errors="replace"),
    )


def scan_dictionary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files in a directory as ``file_name`` and ``file_bytes``."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup="true", pathGlobFilter="*.{csv,CSV}"
    )
    return files_df.select(
        relative_file_name(spark, "_metadata.file_path", folder).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def parse_dictionary_records(files_df: DataFrame) -> DataFrame:
    """Parse Windows-1252 CSV files into records, numbered from 1 after each file's header.

    A description may span multiple lines, so the unit of parallelism is the file.
    """
    header = csv_text.header_names(F.get("records", 0))
    column_indexes = {
        name: csv_text.column_index("header", header_name)
        for name, header_name in DICTIONARY_HEADER.items()
    }
    return (
        DICTIONARY_FILES.conform(files_df)
        .withColumn(
            "records", csv_text.split_records(decode_windows_1252("file_bytes"))
        )
        .withColumn("header", header)
        .withColumns(column_indexes)
        .select(
            "file_name",
            *column_indexes,
            F.posexplode_outer("records").alias("record_no", "record")
        )
        .where("record_no > 0")
        .withColumn("fields", csv_text.split_fields("record"))
        .withColumns(
            {name: csv_text.get_field("fields", name) for name in column_indexes}
        )
        .withColumns({name: csv_text.token_to_null(name) for name in column_indexes})
        .select("file_name", F.col("record_no").cast("bigint"), *column_indexes)
    )


def with_descriptions(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``entry_count`` and the first entry's ``description``, joining on table and column name."""
    join_keys = ["table_name", "column_name"]
    entries_df = summarize(
        COLUMNS_DESCRIPTION.conform(dictionary_df),
        join_keys,
        entry_count=F.count("*"),
        description=F.min_by("description", "entry_no"),
    )
    return df.join(entries_df, join_keys, "left").fillna(0, "entry_count")


def get_first_entries(records_df: DataFrame) -> DataFrame:
    """Return the first dictionary record and the ``entry_count`` for each table and column name."""
    first_entry = F.min(F.struct("file_name", "record_no", "description"))
    return summarize(
        records_df,
        ["table_name", "column_name"],
        entry_count=F.count("*"),
        dictionary_file=first_entry["file_name"],
        record_no=first_entry["record_no"],
        description=first_entry["description"],
    )


def with_delivered_descriptions(df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add the same columns as ``with_descriptions``, using delivered dictionary records.

    These records identify tables by file name, such as ``Bureau.csv``, so names are normalized first.
    """
    stem = F.lower(F.regexp_extract("table_name", r"^(.*)\.csv$", 1))
    canonical_names = (
        F.when(stem.isin(*source.aliases), source.name)
        for source in SOURCES
        if source.aliases
    )
    normalized_keys = {
        "table_name": F.coalesce(*canonical_names, stem),
        "column_name": F.lower("column_name"),
    }
    entries_df = get_first_entries(records_df.withColumns(normalized_keys)).drop(
        "dictionary_file", "record_no"
    )
    return df.join(entries_df, list(normalized_keys), "left").fillna(0, "entry_count")
