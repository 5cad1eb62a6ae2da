"""Utilities for reading CSV files as numbered lines."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lendloom import filesystem
from lendloom.operators.grouping import summarize
from lendloom.scratch import materialize
from lendloom.sources.schemas import SOURCES

CSV_GLOB = "*.{csv,CSV,csv.gz,csv.bz2}"


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing CSV files."""
    is_file = ".csv" in path.rsplit("/", 1)[-1].lower()
    return is_file or filesystem.count_glob_matches(spark, f"{path}/{CSV_GLOB}") > 0


def relative_file_name(spark: SparkSession, uri_column: str, base_dir: str) -> Column:
    """Convert the file URI in ``uri_column`` to a path relative to ``base_dir``."""
    encoded_path = F.regexp_replace(uri_column, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(filesystem.absolute_path(spark, base_dir)) + 2))


def _delivery_name(relative_path: Column) -> Column:
    """Prefix the path with its source name: ``Bureau.csv`` becomes ``bureau/Bureau.csv``."""
    stem = F.lower(F.regexp_extract(relative_path, r"^[^./]*", 0))
    subpath = F.regexp_replace(relative_path, r"^[^/]*/", "")
    path = relative_path
    for source in SOURCES:
        prefixed_path = F.concat(F.lit(f"{source.name}/"), subpath)
        path = F.when(stem.isin(source.name, *source.aliases), prefixed_path).otherwise(
            path
        )
    return path


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as raw text lines, without line numbers.

    Accepts a batch or streaming reader. Large files are read in parallel splits.
    """
    text_df = reader.options(recursiveFileLookup="true", pathGlobFilter=CSV_GLOB).text(
        path
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Add 1-based, per-file line numbers to the output of ``scan_text`` without sorting any file.

    IDs are consecutive within a split, so a line number is derived from the line's ID and the
    row counts of the file's preceding splits. The IDs are materialized first because another
    scan could produce different splits.
    """
    lines_df = materialize(
        text_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    split_keys = ["file_path", "split_start"]
    splits_df = summarize(
        lines_df, split_keys, size=F.count("*"), last_id=F.max("line_id")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    file_name = _delivery_name(
        relative_file_name(text_df.sparkSession, "file_path", base_dir)
    )
    offsets_df = splits_df.select(
        *split_keys,
        file_name.alias("file_name"),
        (last_line_no - F.col("last_id")).alias("shift"),
    )
    return lines_df.join(materialize(offsets_df), split_keys).select(
        "file_name", (F.col("line_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_lines(
    spark: SparkSession, base_dir: str, path: str | None = None
) -> DataFrame:
    """Read numbered lines from the CSV files in ``base_dir``, or from one ``path`` within it.

    Each source is stored as a subdirectory or a single file named after the source.
    """
    return number_lines(scan_text(spark.read, path or base_dir), base_dir)
