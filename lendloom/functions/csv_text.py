"""Expressions for parsing CSV records with RFC 4180 quoting.

Spark's CSV reader applies one schema to all files by position and silently repairs bad quoting.
These expressions support the per-file headers and per-line validation that deliveries require.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendloom.functions.naming import ColumnOrName, as_column
from lendloom.functions.numeric import parse_double, parse_integer

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_RECORD_IN_FILE = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def is_well_quoted(record: ColumnOrName) -> Column:
    """Check whether every quote in the record encloses a whole field or is doubled inside one."""
    record = as_column(record)
    return ~record.contains('"') | record.rlike(_VALID_RECORD)


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a correctly quoted record without splitting it."""
    record = as_column(record)
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED, "")
    ).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: ColumnOrName) -> Column:
    """Split a correctly quoted record into unquoted fields."""
    record = as_column(record)
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    unquoted = F.transform(fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def split_records(file_text: ColumnOrName) -> Column:
    """Split a file's text into non-empty records, allowing line breaks in quoted fields."""
    return F.regexp_extract_all(file_text, F.lit(_RECORD_IN_FILE), 0)


def header_names(record: ColumnOrName) -> Column:
    """Parse a header into column names. An empty or malformed header yields an empty array."""
    record = as_column(record)
    is_valid = (record != "") & is_well_quoted(record)
    return F.when(is_valid, split_fields(record)).otherwise(F.array())


def column_index(names: ColumnOrName, name: str | Column) -> Column:
    """Return the zero-based index of the first exact match in a header, or -1 if not found."""
    return (F.array_position(names, name) - 1).cast("int")


def get_field(fields: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the field at a zero-based index, or null if the index is out of bounds."""
    return F.get(fields, as_column(index))


def token_to_null(text: ColumnOrName) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*NULL_TOKENS), text)


def inferred_type(text: ColumnOrName) -> Column:
    """Infer a group's type: bigint if all integers, double if all numeric or null, else string."""
    row_count = F.count("*")
    return (
        F.when(row_count == 0, "string")
        .when(F.count(parse_integer(text)) == row_count, "bigint")
        .when(F.count(parse_double(text)) == F.count(text), "double")
        .otherwise("string")
    )
