"""Strict CSV reader that loads one or more files as a single table and fails on malformed input.

All columns are preserved, and quoted fields may contain line breaks. Files are read in parallel
splits, except for files with multiline fields, which Spark cannot split.
"""

import csv
from collections import Counter, defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendloom import filesystem
from lendloom.functions import csv_text
from lendloom.functions.naming import quoted
from lendloom.functions.numeric import parse_integer
from lendloom.operators.columns import MissingColumnsError, conform
from lendloom.operators.reshape import union_by_name
from lendloom.scratch import materialize
from lendloom.session import map_concurrently
from lendloom.sources import csv_files
from lendloom.sources.schemas import CLIENT_ID, CONTRACT_ID, LOAN_ID, Source

# Corrupt record column: holds the raw text of records whose field count differs from the header's.
_MALFORMED_RECORD = "_uneven_record"

_GENERIC_SOURCE = Source("input", required={})


def read_csv_table(
    spark: SparkSession, path: str, source: Source = _GENERIC_SOURCE
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with their own headers, as one table.

    For a known source, column names are lowercased and declared columns are cast to their types.
    Other column types are inferred from all values. Null tokens are read as null, so a single ``NA``
    does not turn a numeric column into a string column. Short records are padded with nulls.

    Raises ``ValueError`` for missing required columns, an unclosed quote, a record with too many
    fields, or a non-integer ID.
    """
    raw_df, malformed_df = read_csv_as_strings(spark, path, source)
    if record := malformed_df.first():
        raise ValueError(
            f"{_describe_record_location(spark, path, record.line_text)} is unreadable ({record.reason}); "
            "typed_table_load can set such lines aside"
        )
    _require_integer_ids(raw_df, source, path)
    types = {name: source.columns.get(name) for name in raw_df.columns}
    if undeclared_columns := [
        name for name, data_type in types.items() if data_type is None
    ]:
        inferred_types_df = raw_df.agg(
            *(csv_text.inferred_type(quoted(name)) for name in undeclared_columns)
        )
        types |= dict(zip(undeclared_columns, inferred_types_df.first()))
    return conform(raw_df, types)


def read_csv_as_strings(
    spark: SparkSession, path: str, source: Source = _GENERIC_SOURCE
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: valid records as string columns, and records with too many fields."""
    multiline_files = _find_multiline_files(spark, path)
    files = [unquote(uri) for uri in csv_files.scan_text(spark.read, path).inputFiles()]
    headers = map_concurrently(
        spark, lambda file: _read_column_names(spark, file, source), files
    )
    files_by_layout = defaultdict(list)
    for file, column_names in sorted(zip(files, headers)):
        files_by_layout[
            column_names, filesystem.absolute_path(spark, file) in multiline_files
        ].append(file)
    parsed_df = materialize(
        union_by_name(
            _read_string_columns(spark, paths, *layout)
            for layout, paths in files_by_layout.items()
        )
    )
    malformed_df = parsed_df.where(F.isnotnull(_MALFORMED_RECORD)).select(
        F.lit("too_many_fields").alias("reason"),
        F.col(_MALFORMED_RECORD).alias("line_text"),
    )
    return (
        parsed_df.where(F.isnull(_MALFORMED_RECORD)).drop(_MALFORMED_RECORD),
        malformed_df,
    )


def _find_multiline_files(spark: SparkSession, path: str) -> set[str]:
    """Return the paths of files that contain a line break inside a quoted field."""
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    unbalanced_lines_df = csv_files.scan_text(spark.read, path).where(
        quote_count % 2 == 1
    )
    counts_by_file = dict(unbalanced_lines_df.groupBy("file_path").count().collect())
    if unclosed_quote_files := sorted(
        file for file, line_count in counts_by_file.items() if line_count % 2
    ):
        raise ValueError(
            f"{unquote(unclosed_quote_files[0])} is unreadable (invalid_quoting)"
        )
    return {filesystem.absolute_path(spark, unquote(file)) for file in counts_by_file}


def _read_column_names(
    spark: SparkSession, file: str, source: Source
) -> tuple[str, ...]:
    """Read a file's header, renaming empty names to ``_c<index>`` and duplicates to ``<name>_<index>``."""
    header = next(
        csv.reader([filesystem.read_first_line(spark, file).removeprefix("\ufeff")]), []
    )
    column_names, name_counts = [], Counter()
    for index, raw_name in enumerate(header):
        name = (raw_name.lower() if source.required else raw_name) or f"_c{index}"
        column_names.append(f"{name}_{index}" if name_counts[name.lower()] else name)
        name_counts[name.lower()] += 1
    if missing := [
        name.upper() for name in source.required if name not in column_names
    ]:
        raise MissingColumnsError({file: missing})
    return tuple(column_names)


def _read_string_columns(
    spark: SparkSession,
    files: list[str],
    column_names: tuple[str, ...],
    multi_line: bool,
) -> DataFrame:
    raw_df = spark.read.csv(
        files,
        StructType(
            [
                StructField(name, StringType())
                for name in (*column_names, _MALFORMED_RECORD)
            ]
        ),
        header=True,
        escape='"',
        multiLine=multi_line,
        columnNameOfCorruptRecord=_MALFORMED_RECORD,
    )
    malformed_record = F.when(
        csv_text.field_count(_MALFORMED_RECORD) > len(column_names),
        F.col(_MALFORMED_RECORD),
    )
    values = (csv_text.token_to_null(quoted(name)) for name in column_names)
    return raw_df.select(*values, malformed_record).toDF(*raw_df.columns)


def _require_integer_ids(raw_df: DataFrame, source: Source, path: str) -> None:
    """Reject IDs such as ``777000.0``, which would be cast to null and silently fail to join."""
    id_columns = [
        name for name in (CLIENT_ID, LOAN_ID, CONTRACT_ID) if name in source.required
    ]
    if id_columns:
        invalid_id = F.coalesce(
            *(F.when(parse_integer(name).isNull(), F.col(name)) for name in id_columns)
        )
        if invalid_row := raw_df.select(invalid_id.alias("id")).dropna().first():
            raise ValueError(
                f"{path} has an id that is not an integer: {invalid_row.id!r}"
            )


def _describe_record_location(spark: SparkSession, path: str, record: str) -> str:
    lines_df = csv_files.read_lines(spark, path.rsplit("/", 1)[0], path)
    line = lines_df.where(F.col("line_text") == record.splitlines()[0]).first()
    return f"Line {line.line_no} of {line.file_name}" if line else f"A record of {path}"
