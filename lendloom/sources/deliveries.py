"""Parse the lines of delivered CSV files into typed rows.

Files are named ``<source>/<anything>`` and start with a header line. Columns are matched by exact
uppercase name, so column order may vary between files. Files missing a required column are
rejected, and lines with invalid quoting or too many fields are quarantined.
Lines are never grouped by file, so one large file is parsed with the same parallelism as many
small ones.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.functions import csv_text
from lendloom.operators.columns import conform
from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.scratch import materialize
from lendloom.sources.schemas import SOURCES, Source

LINE_KEY = ("file_name", "line_no")


def filter_by_sources(df: DataFrame, *sources: Source) -> DataFrame:
    """Return the rows whose ``file_name`` belongs to one of the given sources."""
    file_name = F.col("file_name")
    return df.where(
        reduce(or_, (file_name.startswith(f"{source.name}/") for source in sources))
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (an array of names), ``header_line_no`` and ``data_lines``.

    Eagerly counts the lines without reading their text. Only the leading lines are fetched.
    """
    file_stats_df = materialize(
        summarize(
            lines, "file_name", line_no=F.min("line_no"), data_lines=F.count("*") - 1
        )
    )
    header_candidates_df = lines.where(
        F.col("line_no") <= file_stats_df.agg(F.max("line_no")).first()[0]
    )
    return file_stats_df.join(header_candidates_df, list(LINE_KEY)).select(
        "file_name",
        csv_text.header_names("line_text").alias("header"),
        F.col("line_no").alias("header_line_no"),
        "data_lines",
    )


def validate_file_headers(
    lines: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Check headers for required columns, adding ``source``, ``missing_columns`` and ``accepted``."""
    source_name = F.substring_index("file_name", "/", 1)
    required_columns = F.coalesce(
        *(
            F.when(
                source_name == source.name,
                ",".join(sorted(map(str.upper, source.required))),
            )
            for source in sources
        )
    )
    missing_columns = F.array_except(F.split(required_columns, ","), "header")
    return extract_file_headers(filter_by_sources(lines, *sources)).withColumns(
        {
            "source": source_name,
            "missing_columns": F.array_join(missing_columns, ","),
            "accepted": F.size(missing_columns) == 0,
        }
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their missing columns in sorted order."""
    return files.where("NOT accepted").select(
        "file_name",
        "source",
        F.lit("missing_columns").alias("reason"),
        "missing_columns",
        "data_lines",
    )


def _classify_data_lines(
    lines: DataFrame, files: DataFrame, layout: Mapping[str, Column]
) -> DataFrame:
    """Return the non-empty data lines of accepted files, with ``reason`` set for malformed lines."""
    layouts_df = (
        files.where("accepted")
        .withColumns({"width": F.size("header"), **layout})
        .select("file_name", "header_line_no", "width", *layout)
    )
    reason = F.when(~csv_text.is_well_quoted("line_text"), "invalid_quoting").when(
        csv_text.field_count("line_text") > F.col("width"), "too_many_fields"
    )
    return (
        lookup_join(lines, layouts_df, "file_name", "inner")
        .where("line_no > header_line_no AND line_text != ''")
        .withColumn("reason", reason)
    )


def get_quarantined_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the malformed lines of accepted files, each with its quarantine reason."""
    malformed_df = _classify_data_lines(lines, files, {}).where("reason IS NOT NULL")
    return malformed_df.select(*LINE_KEY, "reason", "line_text")


def parse_accepted_records(
    lines: DataFrame, files: DataFrame, **layout: Column
) -> DataFrame:
    """Split the valid lines of accepted files into ``fields``.

    Each keyword argument adds a column that is computed once per file from its row in ``files``.
    """
    valid_df = _classify_data_lines(lines, files, layout).where("reason IS NULL")
    return valid_df.select(
        *LINE_KEY, *layout, csv_text.split_fields("line_text").alias("fields")
    )


class ParsedLines(NamedTuple):
    """A source's valid lines as typed rows, and its quarantined lines with their reasons."""

    rows: DataFrame
    quarantined: DataFrame


def parse_lines(
    lines: DataFrame, files: DataFrame, source: Source, columns: Sequence[str] = ()
) -> ParsedLines:
    """Validate and parse a source's lines once, materializing the result in scratch storage.

    Valid rows contain the file name, line number and typed columns; only quarantined lines retain
    their raw text. Null tokens, missing fields, missing optional columns and unparseable numbers
    all become null.
    """
    types = source.types(*columns)
    column_indexes = {
        name: csv_text.column_index("header", name.upper()) for name in types
    }
    string_columns = [
        name for name, data_type in types.items() if data_type == "string"
    ]
    is_valid = F.isnull("reason")
    quarantine_columns = [*LINE_KEY, "reason", "line_text"]
    raw_df = (
        _classify_data_lines(
            filter_by_sources(lines, source),
            filter_by_sources(files, source),
            column_indexes,
        )
        .withColumn("fields", F.when(is_valid, csv_text.split_fields("line_text")))
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .withColumns({name: csv_text.get_field("fields", name) for name in types})
        .withColumns({name: csv_text.token_to_null(name) for name in string_columns})
    )
    parsed_df = materialize(
        conform(raw_df, types, source.name, keep=quarantine_columns)
    )
    return ParsedLines(
        parsed_df.where(is_valid).select(*LINE_KEY, *types),
        parsed_df.where(~is_valid).select(*quarantine_columns),
    )
